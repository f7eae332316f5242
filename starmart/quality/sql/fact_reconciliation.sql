-- uses: log_events, songplay_rows
WITH logged AS (
    SELECT
        event_date AS play_date,
        count(*) AS n_logged,
        count(*) - count(user_id) AS n_without_user,
        count(user_id) - count(DISTINCT event) FILTER (user_id IS NOT NULL) AS n_repeats
    FROM log_events AS event
    WHERE page = 'NextSong'
    GROUP BY event_date
)
SELECT
    logged.*,
    count(sp_start_time) AS n_fact,
    count(sp_start_time) - count(sp_song_id) AS n_without_song,
    n_fact - (n_logged - n_without_user - n_repeats) AS drift
FROM logged LEFT JOIN songplay_rows ON sp_start_time::DATE = play_date
GROUP BY play_date, n_logged, n_without_user, n_repeats
