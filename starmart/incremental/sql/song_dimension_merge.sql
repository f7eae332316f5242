-- uses: dim_song
WITH delivered AS (
    SELECT DISTINCT ON (song_id) * FROM song_batches
    WHERE song_id IS NOT NULL
    ORDER BY batch_no DESC, record_id DESC
)
SELECT *, 'kept' AS action, NULL::INTEGER AS batch_no
FROM dim_song ANTI JOIN delivered USING (song_id)
UNION ALL
SELECT
    song_id, title, artist_id, year, duration,
    CASE WHEN song_id IN (SELECT song_id FROM songs) THEN 'updated' ELSE 'inserted' END,
    batch_no
FROM delivered
