-- uses: user_plays, songplay_rows
WITH rebuilt AS (
    SELECT
        event_time, user_id::VARCHAR, level, song_id, artist_id, sessionid, location, useragent
    FROM user_plays
    LEFT JOIN (SELECT * FROM songs UNION ALL BY NAME SELECT * FROM song_batches)
        ON song = title AND artist = artist_name AND length = duration
)
SELECT 'delete' AS action, * FROM (SELECT * FROM songplay_rows EXCEPT SELECT * FROM rebuilt)
UNION ALL
SELECT 'insert', * FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM songplay_rows)
