-- uses: songplay_rows
SELECT
    floor(artist_latitude)::INTEGER AS lat_cell,
    floor(artist_longitude)::INTEGER AS lon_cell,
    count(DISTINCT artist_id) AS n_artists,
    count(sp_artist_id) AS n_plays,
    count(DISTINCT sp_user_id) AS n_listeners
FROM (SELECT DISTINCT artist_id FROM songs WHERE artist_id IS NOT NULL)
LEFT JOIN (
    SELECT DISTINCT ON (artist_id) artist_id, artist_latitude, artist_longitude
    FROM songs WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    ORDER BY artist_latitude, artist_longitude
) USING (artist_id)
LEFT JOIN songplay_rows ON sp_artist_id = artist_id
GROUP BY lat_cell, lon_cell
