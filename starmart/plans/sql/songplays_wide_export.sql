-- uses: songplay_rows, dim_users, dim_song, dim_artist, dim_time
SELECT
    plays.*, first_name, last_name, gender, title, release_year, name AS artist_name,
    location AS artist_location, year, month, hour, weekday
FROM songplay_rows AS plays
LEFT JOIN (
    SELECT DISTINCT ON (user_id, level) * FROM dim_users
    ORDER BY first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST
) ON user_id = sp_user_id::INTEGER AND level = sp_level
LEFT JOIN (
    SELECT DISTINCT ON (song_id) song_id, title, year AS release_year FROM dim_song
    ORDER BY title, year NULLS LAST
) ON song_id = sp_song_id
LEFT JOIN (
    SELECT DISTINCT ON (artist_id) * FROM dim_artist ORDER BY name NULLS LAST, location NULLS LAST
) ON artist_id = sp_artist_id
LEFT JOIN dim_time ON start_time = sp_start_time
