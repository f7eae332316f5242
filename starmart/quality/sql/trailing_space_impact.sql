-- uses: songplays_ignoring_trailing_spaces, songplay_rows
SELECT
    CAST(sp_start_time AS DATE) AS play_date,
    count(*) FILTER (side = 'both') AS n_same,
    count(*) FILTER (side = 'old') AS n_only_old,
    count(*) FILTER (side = 'new') AS n_only_new
FROM (
    SELECT *, 'both' AS side
    FROM (FROM songplays_ignoring_trailing_spaces INTERSECT FROM songplay_rows)
    UNION ALL
    SELECT *, 'old' FROM (FROM songplays_ignoring_trailing_spaces EXCEPT FROM songplay_rows)
    UNION ALL
    SELECT *, 'new' FROM (FROM songplay_rows EXCEPT FROM songplays_ignoring_trailing_spaces)
)
GROUP BY play_date
