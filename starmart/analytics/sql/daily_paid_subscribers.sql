-- uses: user_events
WITH day_ends AS (
    SELECT user_id, event_date AS day, first(level = 'paid' ORDER BY ts DESC, level <> 'paid') AS paid
    FROM user_events GROUP BY user_id, event_date
),
states AS (
    SELECT
        event_date,
        arg_max(paid, day) AS is_paid,
        coalesce(arg_max(paid, day) FILTER (day < event_date), false) AS was_paid
    FROM (SELECT DISTINCT day AS event_date FROM day_ends)
    JOIN day_ends ON day <= event_date
    GROUP BY event_date, user_id
)
SELECT
    event_date, count(*) AS n_known, count(*) FILTER (is_paid) AS n_paid,
    count(*) FILTER (is_paid AND NOT was_paid) AS n_gained,
    count(*) FILTER (was_paid AND NOT is_paid) AS n_lost
FROM states
GROUP BY event_date
