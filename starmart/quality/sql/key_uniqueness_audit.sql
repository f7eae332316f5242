-- uses: songplay_rows, dim_users, dim_song, dim_artist, dim_time
WITH keyed AS (
    SELECT 'songplays' AS table_name, (row_number() OVER ())::VARCHAR AS key FROM songplay_rows
    UNION ALL SELECT 'users', user_id || ' ' || level FROM dim_users
    UNION ALL SELECT 'song', song_id FROM dim_song
    UNION ALL SELECT 'artist', artist_id FROM dim_artist
    UNION ALL SELECT 'time', start_time::VARCHAR FROM dim_time
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_null_keys,
    count(key) AS n_keys,
    count(key) FILTER (n > 1) AS n_repeated_keys,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM unnest(['songplays', 'users', 'song', 'artist', 'time']) AS star (table_name)
LEFT JOIN (SELECT table_name, key, count(*) AS n FROM keyed GROUP BY ALL) USING (table_name)
GROUP BY table_name
