-- uses: user_plays
WITH days AS (SELECT DISTINCT user_id, event_date AS day FROM user_plays),
streaks AS (
    SELECT user_id, opening.day AS first_day, min(closing.day) AS last_day
    FROM (SELECT user_id, day FROM days EXCEPT SELECT user_id, day + 1 FROM days) AS opening
    JOIN (SELECT user_id, day FROM days EXCEPT SELECT user_id, day - 1 FROM days) AS closing
        USING (user_id)
    WHERE closing.day >= opening.day
    GROUP BY user_id, opening.day
)
SELECT
    user_id,
    sum(last_day - first_day + 1)::INTEGER AS n_days,
    count(*)::INTEGER AS n_streaks,
    max(last_day - first_day + 1)::INTEGER AS longest_days,
    first(first_day ORDER BY last_day - first_day DESC, first_day) AS longest_start,
    first(last_day ORDER BY last_day - first_day DESC, first_day) AS longest_end
FROM streaks
GROUP BY user_id
