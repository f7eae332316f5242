-- uses: songplay_rows
WITH RECURSIVE heard AS (
    SELECT DISTINCT sp_user_id, sp_session_id, sp_artist_id
    FROM songplay_rows WHERE sp_artist_id IS NOT NULL
),
contained (sp_user_id, sp_session_id, ids) AS (
    SELECT sp_user_id, sp_session_id, [sp_artist_id] FROM heard
    UNION ALL
    SELECT sp_user_id, sp_session_id, list_append(ids, sp_artist_id)
    FROM contained JOIN heard USING (sp_user_id, sp_session_id)
    WHERE sp_artist_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, sp_artist_id) >= 20
)
SELECT array_to_string(ids, ',') AS artist_ids, len(ids)::INTEGER AS n_artists, count(*) AS n_sessions
FROM contained
WHERE len(ids) >= 2
GROUP BY ids
