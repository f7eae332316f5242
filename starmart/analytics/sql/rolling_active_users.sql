-- uses: user_events
WITH visits AS (
    SELECT DISTINCT
        user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM user_events
)
SELECT
    event_date,
    count(*) FILTER (day = event_date) AS dau,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    count(*) FILTER (first_day = event_date) AS n_new,
    dau / mau AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM visits)
JOIN visits ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
