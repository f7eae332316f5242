-- uses: songplay_rows
SELECT
    sp_start_time::DATE AS play_date,
    row_number() OVER (PARTITION BY play_date ORDER BY count(*) DESC, song_id)::INTEGER AS rank,
    song_id, title, count(*) AS n_plays, count(DISTINCT sp_user_id) AS n_listeners
FROM songplay_rows
JOIN (SELECT song_id, min(title) AS title FROM songs GROUP BY song_id) ON song_id = sp_song_id
GROUP BY play_date, song_id, title
QUALIFY rank <= 10
