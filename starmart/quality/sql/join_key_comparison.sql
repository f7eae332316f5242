WITH candidates AS (
    SELECT
        count(DISTINCT song_id) AS title,
        count(DISTINCT song_id) FILTER (artist = artist_name) AS title_artist,
        count(DISTINCT song_id) FILTER (artist = artist_name AND length = duration)
            AS title_artist_duration
    FROM (SELECT row_number() OVER () AS play_no, * FROM logdata WHERE page = 'NextSong')
    LEFT JOIN songs ON song = songs.title
    GROUP BY play_no
)
SELECT
    join_key,
    count(*) FILTER (n = 0) AS n_unmatched,
    count(*) FILTER (n = 1) AS n_unique,
    count(*) FILTER (n > 1) AS n_ambiguous,
    coalesce(max(n), 0) AS max_candidates
FROM unnest(['title', 'title_artist', 'title_artist_duration']) AS ways (join_key)
LEFT JOIN (UNPIVOT candidates ON COLUMNS(*) INTO NAME join_key VALUE n) USING (join_key)
GROUP BY join_key
