WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM songs WHERE artist_id IS NOT NULL
),
reached (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reached.artist_id, namesake.artist_id
    FROM reached
    JOIN credits AS known ON known.artist_id = reached.other_id
    JOIN credits AS namesake ON namesake.name = known.name
)
SELECT artist_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY artist_id
