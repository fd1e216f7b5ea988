-- Playlists by distinct matches, top five.
SELECT CAST(row_number() OVER (ORDER BY matches_played DESC, playlist_id) AS INTEGER) AS rank, playlist_id,
       matches_played
FROM (SELECT playlist_id, count(DISTINCT match_id) AS matches_played FROM matches
      WHERE playlist_id IS NOT NULL GROUP BY playlist_id)
QUALIFY rank <= 5
