-- uses: songplay_rows, dim_time
SELECT row_number() OVER (ORDER BY count(*) DESC, hour)::INTEGER AS rank, hour, count(*) AS n
FROM songplay_rows JOIN dim_time ON sp_start_time = start_time
GROUP BY hour
QUALIFY rank <= 3
