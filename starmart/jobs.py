"""Registry of the jobs that run on a data directory, keyed by CLI job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.analytics.catalogue import (
    catalogue_reach_by_decade,
    plays_by_artist_origin,
)
from starmart.analytics.charts import (
    artist_plays_counted_once,
    daily_song_chart,
    play_concentration,
    top_artists_by_location,
    weekly_artist_movers,
)
from starmart.analytics.listeners import (
    listening_streaks,
    plays_by_device,
    plays_by_gender_and_level,
    rolling_active_users,
    user_listening_profile,
    weekly_cohort_retention,
)
from starmart.analytics.sessions import (
    overlapping_sessions,
    page_transitions,
    session_summary,
    song_skip_rates,
    visitor_event_attribution,
)
from starmart.analytics.sketches import (
    approx_heavy_songs,
    approx_listener_counts,
    approx_returning_listeners,
    approx_session_quantiles,
)
from starmart.analytics.subscriptions import (
    daily_paid_subscribers,
    plan_period_usage,
    upgrade_funnel,
    user_level_history,
)
from starmart.analytics.traffic import (
    peak_concurrent_plays,
    plays_calendar_rollup,
    weekday_hour_heatmap,
)
from starmart.incremental.compaction import fact_compaction
from starmart.incremental.daily_totals import daily_totals_restatement
from starmart.incremental.dimensions import (
    artist_history_merge,
    song_dimension_merge,
    users_current_upsert,
)
from starmart.incremental.erasure import erased_user_suppression, user_erasure
from starmart.incremental.facts import incremental_fact_load, late_catalogue_backfill
from starmart.incremental.rollback import delivery_rollback
from starmart.mining.together import frequent_artist_sets, songs_played_together
from starmart.mining.transitions import artist_communities, song_pagerank
from starmart.models.embeddings import song_embeddings
from starmart.models.forecast import hourly_traffic_forecast
from starmart.models.propensity import churn_prediction, upgrade_propensity
from starmart.models.recommendations import artist_recommendations
from starmart.models.release_years import release_year_estimate
from starmart.models.segments import listener_segments
from starmart.plans.build import (
    build_star_schema,
    dim_artist,
    dim_song,
    dim_time,
    dim_users,
    fact_songplays,
    refresh_restart,
)
from starmart.plans.evolution import quarantine_replay, staging_schema_change
from starmart.plans.export import songplays_wide_export
from starmart.plans.questions import (
    busiest_hours,
    most_played_song,
    most_played_year,
    most_popular_artist,
    question_report,
    table_counts,
)
from starmart.plans.refresh import full_refresh, load_new_files
from starmart.plans.staging import load_rejects, stage_log, stage_songs, strict_log_load
from starmart.plans.star import songplay_ids, songplays_ignoring_trailing_spaces
from starmart.quality.arrivals import arrival_delay_report
from starmart.quality.artists import artist_identity_clusters, artist_master_record
from starmart.quality.audits import (
    fact_reconciliation,
    key_uniqueness_audit,
    staging_column_profile,
    star_join_audit,
)
from starmart.quality.matching import (
    catalogue_gaps,
    fuzzy_catalogue_match,
    join_key_comparison,
)
from starmart.quality.migration import trailing_space_impact
from starmart.quality.raw_keys import raw_key_report
from starmart.streaming.lateness import stream_late_event_routing
from starmart.streaming.loading import stream_songplays
from starmart.streaming.plan_changes import stream_plan_changes
from starmart.streaming.traffic import stream_hourly_traffic, stream_trending_songs
from starmart.streaming.users import (
    stream_listening_sessions,
    stream_plays_before_upgrade,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        full_refresh,
        load_new_files,
        stage_log,
        stage_songs,
        load_rejects,
        strict_log_load,
        build_star_schema,
        refresh_restart,
        fact_songplays,
        dim_users,
        dim_song,
        dim_artist,
        dim_time,
        songplay_ids,
        songplays_ignoring_trailing_spaces,
        most_played_song,
        most_popular_artist,
        busiest_hours,
        most_played_year,
        question_report,
        table_counts,
        songplays_wide_export,
        daily_totals_restatement,
        users_current_upsert,
        song_dimension_merge,
        artist_history_merge,
        incremental_fact_load,
        late_catalogue_backfill,
        fact_compaction,
        user_erasure,
        erased_user_suppression,
        delivery_rollback,
        quarantine_replay,
        staging_schema_change,
        arrival_delay_report,
        artist_master_record,
        artist_identity_clusters,
        key_uniqueness_audit,
        star_join_audit,
        staging_column_profile,
        fact_reconciliation,
        join_key_comparison,
        catalogue_gaps,
        fuzzy_catalogue_match,
        raw_key_report,
        trailing_space_impact,
        catalogue_reach_by_decade,
        plays_by_artist_origin,
        daily_song_chart,
        weekly_artist_movers,
        top_artists_by_location,
        artist_plays_counted_once,
        play_concentration,
        rolling_active_users,
        weekly_cohort_retention,
        listening_streaks,
        user_listening_profile,
        plays_by_gender_and_level,
        plays_by_device,
        session_summary,
        page_transitions,
        song_skip_rates,
        overlapping_sessions,
        visitor_event_attribution,
        approx_listener_counts,
        approx_returning_listeners,
        approx_session_quantiles,
        approx_heavy_songs,
        user_level_history,
        plan_period_usage,
        upgrade_funnel,
        daily_paid_subscribers,
        plays_calendar_rollup,
        weekday_hour_heatmap,
        peak_concurrent_plays,
        stream_late_event_routing,
        stream_songplays,
        stream_hourly_traffic,
        stream_trending_songs,
        stream_listening_sessions,
        stream_plan_changes,
        stream_plays_before_upgrade,
        songs_played_together,
        frequent_artist_sets,
        song_pagerank,
        artist_communities,
        song_embeddings,
        hourly_traffic_forecast,
        churn_prediction,
        upgrade_propensity,
        artist_recommendations,
        release_year_estimate,
        listener_segments,
    )
}
