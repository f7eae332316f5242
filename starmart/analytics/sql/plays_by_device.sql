-- uses: songplay_rows
SELECT sp_level AS level,
       nullif(split_part(trim(split_part(platform, ';', 1), ' '), ' ', 1), '') AS os,
       nullif(trim(split_part(platform, ';', 2), ' '), '') AS device,
       count(*) AS n_plays,
       count(DISTINCT sp_user_id) AS n_users,
       count(DISTINCT (sp_user_id, sp_session_id)) AS n_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY sp_level) AS share
FROM (SELECT *, regexp_extract(sp_user_agent, '\(([^)]*)\)', 1) AS platform FROM songplay_rows)
GROUP BY 1, 2, 3
