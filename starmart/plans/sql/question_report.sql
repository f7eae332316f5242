-- uses: most_played_song, most_popular_artist, busiest_hours, most_played_year
SELECT 1 AS question_no, 'What is the most played song?' AS question, 1 AS rank, title AS answer
FROM most_played_song
UNION ALL
SELECT 2, 'What is the most popular artist?', 1, name FROM most_popular_artist
UNION ALL
SELECT 3, 'What are the 3 hours in a day where traffic is the biggest?', rank, hour::VARCHAR
FROM busiest_hours
UNION ALL
SELECT 4, 'What is the most played year for all songs?', 1, year::VARCHAR FROM most_played_year
