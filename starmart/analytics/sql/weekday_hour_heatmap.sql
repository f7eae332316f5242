-- uses: songplay_rows
SELECT
    hour::INTEGER AS hour,
    count(*) FILTER (dayname(sp_start_time) = 'Sunday') AS sunday,
    count(*) FILTER (dayname(sp_start_time) = 'Monday') AS monday,
    count(*) FILTER (dayname(sp_start_time) = 'Tuesday') AS tuesday,
    count(*) FILTER (dayname(sp_start_time) = 'Wednesday') AS wednesday,
    count(*) FILTER (dayname(sp_start_time) = 'Thursday') AS thursday,
    count(*) FILTER (dayname(sp_start_time) = 'Friday') AS friday,
    count(*) FILTER (dayname(sp_start_time) = 'Saturday') AS saturday
FROM range(24) AS hours (hour)
LEFT JOIN songplay_rows ON hour(sp_start_time) = hours.hour
GROUP BY hours.hour
