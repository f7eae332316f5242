-- uses: log_events
SELECT visit.sessionid AS session_id, visit.ts, page, user_id, seen.ts - visit.ts AS wait_ms
FROM (SELECT DISTINCT sessionid, ts, page FROM log_events WHERE user_id IS NULL) AS visit
ASOF LEFT JOIN (
    SELECT sessionid, ts, min(user_id) AS user_id
    FROM log_events WHERE user_id IS NOT NULL GROUP BY sessionid, ts
) AS seen ON visit.sessionid = seen.sessionid AND visit.ts <= seen.ts
