-- uses: songplay_rows, dim_time
SELECT
    ['day', 'month', 'year', 'all'][1 + bit_count(grouping(year, month, day))] AS grain,
    year, month, day, sp_level AS level, count(*) AS n_plays,
    count(DISTINCT sp_user_id) AS n_users,
    count(DISTINCT row(sp_user_id, sp_session_id)) AS n_sessions
FROM songplay_rows JOIN dim_time ON sp_start_time = start_time
GROUP BY ROLLUP (year, month, day), ROLLUP (sp_level)
HAVING count(*) > 0
