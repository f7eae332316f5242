-- uses: level_steps
SELECT user_id, ts AS change_ts, previous_ts, from_level, to_level
FROM level_steps
WHERE from_level <> to_level
