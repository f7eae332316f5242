-- uses: songplay_rows
SELECT
    song_id,
    n_plays,
    row_number() OVER popularity AS position,
    (sum(n_plays) OVER popularity)::BIGINT AS cumulative_plays,
    cumulative_plays / sum(n_plays) OVER () AS cumulative_share
FROM (SELECT sp_song_id AS song_id, count(*) AS n_plays FROM songplay_rows GROUP BY ALL)
WHERE song_id IS NOT NULL
WINDOW popularity AS (ORDER BY n_plays DESC, song_id)
