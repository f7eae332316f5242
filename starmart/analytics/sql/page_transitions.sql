-- uses: user_events
SELECT
    from_page, to_page, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM (
    SELECT
        page AS from_page,
        lead(page) OVER (
            PARTITION BY user_id, sessionid ORDER BY ts, iteminsession NULLS LAST, page
        ) AS to_page
    FROM (SELECT DISTINCT * FROM user_events)
)
GROUP BY from_page, to_page
