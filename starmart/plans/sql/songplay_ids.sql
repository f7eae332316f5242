-- uses: songplay_rows
SELECT
    row_number() OVER (
        ORDER BY
            sp_start_time, sp_user_id, sp_level, sp_song_id NULLS FIRST, sp_artist_id NULLS FIRST,
            sp_session_id, sp_location NULLS FIRST, sp_user_agent NULLS FIRST
    ) AS sp_songplay_id,
    *
FROM songplay_rows
