-- uses: dim_artist
WITH statements AS (
    (
        SELECT DISTINCT ON (artist_id) *, NULL::INTEGER AS from_batch FROM dim_artist
        ORDER BY name NULLS LAST, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST
    )
    UNION ALL
    (
        SELECT DISTINCT ON (artist_id, batch_no)
            artist_id, artist_name, artist_location, artist_latitude, artist_longitude, batch_no
        FROM song_batches
        ORDER BY record_id DESC
    )
),
changes AS (
    SELECT * FROM statements
    WHERE artist_id IS NOT NULL
    QUALIFY row(name, location, latitude, longitude) IS DISTINCT FROM
        lag(row(name, location, latitude, longitude))
        OVER (PARTITION BY artist_id ORDER BY from_batch NULLS FIRST)
)
SELECT
    artist_id, (row_number() OVER history)::INTEGER AS version, name, location, latitude, longitude,
    from_batch, lead(from_batch) OVER history AS to_batch, to_batch IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY artist_id ORDER BY from_batch NULLS FIRST)
