-- The fact table without its ids.
-- uses: user_plays
SELECT DISTINCT
    event_time AS sp_start_time,
    CAST(user_id AS VARCHAR) AS sp_user_id,
    level AS sp_level,
    song_id AS sp_song_id,
    artist_id AS sp_artist_id,
    sessionid AS sp_session_id,
    location AS sp_location,
    useragent AS sp_user_agent
FROM user_plays
LEFT JOIN songs ON song = title AND artist = artist_name AND length = duration
