-- uses: songplay_rows
SELECT
    sp_user_id::INTEGER AS user_id,
    count(*) AS n_plays,
    count(DISTINCT sp_song_id) AS n_songs,
    count(DISTINCT sp_artist_id) AS n_artists,
    top_artist_id,
    count(*) FILTER (sp_artist_id = top_artist_id) AS top_artist_plays,
    top_hour,
    count(*) FILTER (sp_level = 'paid') / count(*) AS paid_share
FROM songplay_rows
LEFT JOIN (
    SELECT DISTINCT ON (sp_user_id) sp_user_id, sp_artist_id AS top_artist_id
    FROM songplay_rows WHERE sp_artist_id IS NOT NULL
    GROUP BY sp_user_id, sp_artist_id ORDER BY count(*) DESC, sp_artist_id
) USING (sp_user_id)
JOIN (
    SELECT DISTINCT ON (sp_user_id) sp_user_id, hour(sp_start_time)::INTEGER AS top_hour
    FROM songplay_rows
    GROUP BY sp_user_id, top_hour ORDER BY count(*) DESC, top_hour
) USING (sp_user_id)
GROUP BY sp_user_id, top_artist_id, top_hour
