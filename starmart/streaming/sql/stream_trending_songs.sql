WITH placed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, make_timestamp(ts * 1000))
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        artist,
        song
    FROM (SELECT DISTINCT * EXCLUDE (batch_no, received_at) FROM log_batches)
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song)::INTEGER
        AS rank,
    artist, song, count(*) AS n_plays
FROM placed
GROUP BY window_start, artist, song
QUALIFY rank <= 5
