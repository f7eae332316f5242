-- uses: songplay_rows, dim_song
SELECT year, count(*) AS n
FROM songplay_rows JOIN dim_song ON sp_song_id = song_id
WHERE year <> 0
GROUP BY year
ORDER BY n DESC, year
LIMIT 1
