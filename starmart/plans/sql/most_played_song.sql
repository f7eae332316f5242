-- uses: songplay_rows, dim_song
SELECT title, count(*) AS n
FROM songplay_rows JOIN dim_song ON sp_song_id = song_id
GROUP BY title
ORDER BY n DESC, title
LIMIT 1
