-- Latest over first points per game, a first 0 counting as 1.
WITH ps AS (SELECT DISTINCT player_name, season, pts FROM player_seasons)
SELECT DISTINCT player_name,
       CAST(last_value(pts) OVER w AS DOUBLE)
         / CASE WHEN CAST(first_value(pts) OVER w AS DOUBLE) = 0 THEN 1.0 ELSE CAST(first_value(pts) OVER w AS DOUBLE) END
         AS ratio_most_recent_to_first
FROM ps WINDOW w AS (PARTITION BY player_name ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
