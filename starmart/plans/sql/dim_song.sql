SELECT DISTINCT song_id, title, artist_id AS artists_id, year, duration FROM songs
