-- uses: songplay_rows
SELECT
    decade,
    count(DISTINCT song_id) AS n_songs,
    count(*) FILTER (sp_song_id IS NULL) AS n_unplayed,
    count(sp_song_id) AS n_plays,
    count(DISTINCT sp_user_id) AS n_listeners
FROM (
    SELECT song_id, min(year) FILTER (year > 0) // 10 * 10 AS decade
    FROM songs WHERE song_id IS NOT NULL GROUP BY song_id
)
LEFT JOIN songplay_rows ON sp_song_id = song_id
GROUP BY decade
