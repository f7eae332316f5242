-- uses: log_events, delivered_events
WITH first_deliveries AS (
    SELECT
        * EXCLUDE (batch_no, received_at),
        CASE WHEN count(*) = count(batch_no) THEN min(batch_no) END AS first_batch
    FROM (SELECT * FROM log_events UNION ALL BY NAME SELECT * FROM delivered_events)
    GROUP BY ALL
)
SELECT
    event_date, level, count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
    count(DISTINCT user_id) AS n_users, max(first_batch) AS last_batch
FROM first_deliveries
GROUP BY event_date, level
