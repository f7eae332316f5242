-- The log deliveries with each event's user, or null, and its time in whole seconds.
SELECT
    *,
    CASE WHEN regexp_full_match(userid, ' *[+-]?[0-9]+ *') THEN try_cast(userid AS INTEGER) END
        AS user_id,
    make_timestamp(ts // 1000 * 1000000) AS event_time,
    CAST(event_time AS DATE) AS event_date
FROM log_batches
