-- uses: songplay_rows, dim_users, dim_song, dim_artist, dim_time
SELECT 'logdata' AS table_name, count(*) AS n FROM logdata
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'songplays', count(*) FROM songplay_rows
UNION ALL SELECT 'users', count(*) FROM dim_users
UNION ALL SELECT 'song', count(*) FROM dim_song
UNION ALL SELECT 'artist', count(*) FROM dim_artist
UNION ALL SELECT 'time', count(*) FROM dim_time
