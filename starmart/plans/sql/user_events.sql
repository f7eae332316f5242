-- uses: log_events
SELECT * FROM log_events WHERE user_id IS NOT NULL
