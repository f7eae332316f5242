WITH votes AS (SELECT DISTINCT * FROM songs WHERE artist_id IS NOT NULL)
SELECT artist_id, name, location, latitude, longitude, n_records
FROM (SELECT artist_id, count(*) AS n_records FROM votes GROUP BY artist_id)
LEFT JOIN (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
    FROM votes WHERE trim(artist_name, ' ') <> ''
    GROUP BY artist_id, name ORDER BY count(*) DESC, name
) USING (artist_id)
LEFT JOIN (
    SELECT DISTINCT ON (artist_id) artist_id, artist_location AS location
    FROM votes WHERE trim(artist_location, ' ') <> ''
    GROUP BY artist_id, location ORDER BY count(*) DESC, location
) USING (artist_id)
LEFT JOIN (
    SELECT DISTINCT ON (artist_id)
        artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM votes WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
    GROUP BY artist_id, latitude, longitude ORDER BY count(*) DESC, latitude, longitude
) USING (artist_id)
