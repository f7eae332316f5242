-- uses: songplay_rows
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY sp_song_id) AS n
    FROM (SELECT DISTINCT sp_user_id, sp_session_id, sp_song_id FROM songplay_rows)
    WHERE sp_song_id IS NOT NULL
)
SELECT
    a.sp_song_id AS song_a, b.sp_song_id AS song_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT row(sp_user_id, sp_session_id)) FROM heard) / (a.n * b.n)
        AS lift
FROM heard AS a JOIN heard AS b USING (sp_user_id, sp_session_id)
WHERE a.sp_song_id < b.sp_song_id
GROUP BY song_a, song_b, n_a, n_b
HAVING count(*) >= 3
