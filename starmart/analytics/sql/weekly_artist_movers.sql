-- uses: songplay_rows
WITH ranked AS (
    SELECT
        date_trunc('week', sp_start_time)::DATE AS week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, sp_artist_id)::INTEGER
            AS rank,
        sp_artist_id AS artist_id,
        count(*) AS n_plays
    FROM songplay_rows
    WHERE sp_artist_id IS NOT NULL
    GROUP BY week_start, sp_artist_id
)
SELECT
    now.*, earlier.rank AS previous_rank, coalesce(earlier.n_plays, 0) AS previous_plays,
    earlier.rank - now.rank AS rank_gain
FROM ranked AS now
LEFT JOIN ranked AS earlier
    ON earlier.artist_id = now.artist_id AND earlier.week_start = now.week_start - 7
WHERE now.rank <= 20
