-- uses: delivered_events
WITH placed AS (
    SELECT
        date_trunc('hour', event_time) AS hour_start,
        epoch_ms(hour_start + INTERVAL 25 HOUR) AS closes_at,
        (SELECT max(ts) FROM log_batches WHERE batch_no < event.batch_no) AS greatest_before
    FROM delivered_events AS event
)
SELECT
    hour_start,
    count(*) FILTER (coalesce(greatest_before < closes_at, true)) AS n_on_time,
    count(*) FILTER (greatest_before >= closes_at) AS n_late,
    (SELECT max(ts) FROM log_batches) >= closes_at AS closed
FROM placed
GROUP BY hour_start, closes_at
