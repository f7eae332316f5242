-- uses: user_events
SELECT * FROM user_events WHERE page = 'NextSong'
