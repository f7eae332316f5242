SELECT
    song, artist, length,
    CASE
        WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'incomplete'
        WHEN EXISTS (FROM songs WHERE title = song AND artist_name = artist) THEN 'other_duration'
        WHEN EXISTS (FROM songs WHERE title = song) THEN 'other_artist'
        ELSE 'unknown_title'
    END AS reason,
    n_plays, first_ts, last_ts
FROM (
    SELECT song, artist, length, count(*) AS n_plays, min(ts) AS first_ts, max(ts) AS last_ts
    FROM logdata
    ANTI JOIN songs ON song = title AND artist = artist_name AND length = duration
    WHERE page = 'NextSong'
    GROUP BY song, artist, length
)
