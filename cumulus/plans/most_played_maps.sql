-- Maps by distinct matches, top five.
SELECT CAST(row_number() OVER (ORDER BY matches_played DESC, mapid) AS INTEGER) AS rank, mapid, matches_played
FROM (SELECT mapid, count(DISTINCT match_id) AS matches_played FROM matches WHERE mapid IS NOT NULL GROUP BY mapid)
QUALIFY rank <= 5
