-- The fact rows that log deliveries add, without their ids.
-- uses: delivered_events, songplay_rows
WITH delivered AS (
    SELECT
        min(batch_no) AS batch_no,
        event_time AS sp_start_time,
        user_id::VARCHAR AS sp_user_id,
        level AS sp_level,
        song_id AS sp_song_id,
        artist_id AS sp_artist_id,
        sessionid AS sp_session_id,
        location AS sp_location,
        useragent AS sp_user_agent
    FROM delivered_events
    LEFT JOIN songs ON song = title AND artist = artist_name AND length = duration
    WHERE page = 'NextSong' AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT min(batch_no) AS batch_no, * EXCLUDE (batch_no)
FROM (SELECT * FROM delivered UNION ALL SELECT NULL, * FROM songplay_rows)
GROUP BY ALL
HAVING count(*) = count(batch_no)
