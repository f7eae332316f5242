-- uses: songplay_rows, dim_users, dim_song, dim_artist, dim_time
WITH plays AS (
    SELECT
        'users' AS dimension,
        sp_user_id IS NULL AS null_key,
        (SELECT count(*) FROM dim_users WHERE user_id = sp_user_id::INTEGER AND level = sp_level)
            AS partners
    FROM songplay_rows
    UNION ALL
    SELECT 'song', sp_song_id IS NULL, (SELECT count(*) FROM dim_song WHERE song_id = sp_song_id)
    FROM songplay_rows
    UNION ALL
    SELECT
        'artist',
        sp_artist_id IS NULL,
        (SELECT count(*) FROM dim_artist WHERE artist_id = sp_artist_id)
    FROM songplay_rows
    UNION ALL
    SELECT
        'time',
        sp_start_time IS NULL,
        (SELECT count(*) FROM dim_time WHERE start_time = sp_start_time)
    FROM songplay_rows
)
SELECT
    dimension,
    count(partners) AS n_plays,
    count(*) FILTER (null_key) AS n_null_keys,
    count(*) FILTER (NOT null_key AND partners = 0) AS n_orphans,
    count(*) FILTER (partners > 1) AS n_multiplied,
    coalesce(sum(partners), 0)::BIGINT AS n_joined
FROM unnest(['users', 'song', 'artist', 'time']) AS dimensions (dimension)
LEFT JOIN plays USING (dimension)
GROUP BY dimension
