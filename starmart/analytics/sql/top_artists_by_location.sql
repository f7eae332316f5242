-- uses: songplay_rows
SELECT
    location,
    row_number() OVER (PARTITION BY location ORDER BY n_plays DESC, artist_id)::INTEGER AS rank,
    artist_id,
    n_plays,
    n_plays / sum(n_plays) OVER (PARTITION BY location) AS share,
    share / (sum(n_plays) OVER (PARTITION BY artist_id) / sum(n_plays) OVER ()) AS lift
FROM (
    SELECT sp_location AS location, sp_artist_id AS artist_id, count(*) AS n_plays
    FROM songplay_rows
    WHERE sp_location IS NOT NULL AND sp_artist_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
