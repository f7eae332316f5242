-- uses: user_events, user_plays
SELECT upgrade.user_id, upgrade.ts AS upgrade_ts, play.ts AS play_ts, artist, song
FROM (SELECT DISTINCT user_id, ts FROM user_events WHERE page = 'Submit Upgrade') AS upgrade
LEFT JOIN (SELECT DISTINCT user_id, ts, artist, song FROM user_plays) AS play
    ON play.user_id = upgrade.user_id AND play.ts >= upgrade.ts - 1800000 AND play.ts < upgrade.ts
