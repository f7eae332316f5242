-- uses: table_counts
SELECT step_no, table_name, attempt, n AS n_rows
FROM (
    VALUES (1, 'songplays', 1), (2, 'users', 1), (3, 'song', 2), (4, 'artist', 2), (5, 'time', 2)
) AS steps (step_no, table_name, attempt)
JOIN table_counts USING (table_name)
