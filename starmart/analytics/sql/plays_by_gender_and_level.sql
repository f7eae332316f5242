-- uses: songplay_rows, dim_users
SELECT
    gender, level, count(*) AS n_joined, count(DISTINCT play) AS n_plays,
    count(DISTINCT user_id) AS n_users
FROM songplay_rows AS play
JOIN dim_users ON user_id = sp_user_id::INTEGER AND level = sp_level
GROUP BY gender, level
