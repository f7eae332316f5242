-- uses: user_level_history, user_plays
SELECT periods.*, count(ts) AS n_plays, count(DISTINCT event_date) AS n_days
FROM user_level_history AS periods
LEFT JOIN (SELECT DISTINCT user_id, sessionid, ts, event_date FROM user_plays) AS plays
    ON plays.user_id = periods.user_id
    AND ts >= valid_from_ts
    AND (is_current OR ts < valid_to_ts)
GROUP BY ALL
