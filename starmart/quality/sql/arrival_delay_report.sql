WITH first_arrivals AS (
    SELECT * EXCLUDE (batch_no, received_at), min(row(batch_no, received_at)) AS arrival
    FROM (SELECT * FROM log_batches UNION ALL BY NAME SELECT * FROM logdata)
    GROUP BY ALL
    HAVING count(*) = count(batch_no)
),
delays AS (
    SELECT
        arrival[1] AS batch_no,
        floor(epoch_us(arrival[2]) * 0.001)::BIGINT - ts AS delay
    FROM first_arrivals
),
ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY batch_no ORDER BY delay) AS share FROM delays
)
SELECT
    batch_no,
    n_rows,
    count(delay) AS n_new,
    n_rows - n_new AS n_resent,
    count(*) FILTER (delay > 3600000) AS n_late,
    min(delay) FILTER (share >= 0.5) AS median_delay_ms,
    min(delay) FILTER (share >= 0.95) AS p95_delay_ms,
    max(delay) AS max_delay_ms
FROM (SELECT batch_no, count(*) AS n_rows FROM log_batches GROUP BY batch_no)
LEFT JOIN ranked USING (batch_no)
GROUP BY batch_no, n_rows
