-- Maps where the most-awarded medal is earned most.
WITH a AS (SELECT DISTINCT * FROM medal_awards),
top AS (SELECT medal_id FROM a GROUP BY medal_id ORDER BY sum(COALESCE("count", 0)) DESC, medal_id LIMIT 1),
per AS (SELECT m.mapid, a.medal_id, sum(COALESCE(a."count", 0))::BIGINT AS medals_earned
        FROM a JOIN top USING (medal_id) JOIN matches m ON m.match_id = a.match_id
        WHERE m.mapid IS NOT NULL GROUP BY m.mapid, a.medal_id)
SELECT CAST(row_number() OVER (ORDER BY medals_earned DESC, mapid) AS INTEGER) AS rank, mapid, medal_id,
       medals_earned
FROM per QUALIFY rank <= 5
