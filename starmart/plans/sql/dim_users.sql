-- uses: user_events
SELECT DISTINCT user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM user_events
