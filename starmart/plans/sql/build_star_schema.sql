-- uses: table_counts
WITH filled AS (
    SELECT 'songplays' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS sp_songplay_id, count(COLUMNS(*)) FROM songplay_rows)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'users', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_users) ON COLUMNS(*))
    UNION ALL
    SELECT 'song', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_song) ON COLUMNS(*))
    UNION ALL
    SELECT 'artist', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_artist) ON COLUMNS(*))
    UNION ALL
    SELECT 'time', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_time) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, n AS n_rows, n - value AS n_nulls
FROM filled JOIN table_counts USING (table_name)
