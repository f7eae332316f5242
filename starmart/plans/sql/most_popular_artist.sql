-- uses: songplay_rows, dim_artist
SELECT name, count(*) AS n
FROM songplay_rows JOIN dim_artist ON sp_artist_id = artist_id
GROUP BY name
ORDER BY n DESC, name NULLS LAST
LIMIT 1
