-- uses: user_plays
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM user_plays),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, count(*) AS n_active,
    cohort_size, n_active / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
