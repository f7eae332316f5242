-- uses: songplay_rows, dim_artist
SELECT
    artist_id, min(name) AS name, n_plays, n_plays * count(*) AS n_joined,
    rank() OVER (ORDER BY n_plays DESC) AS rank
FROM (SELECT sp_artist_id AS artist_id, count(*) AS n_plays FROM songplay_rows GROUP BY ALL)
JOIN dim_artist USING (artist_id)
GROUP BY artist_id, n_plays
