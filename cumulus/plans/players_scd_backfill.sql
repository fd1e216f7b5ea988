-- Versions of (scoring class, active) over a player-by-season grid, as of the season before the latest.
WITH ps AS (SELECT DISTINCT player_name, season, pts FROM player_seasons),
bound AS (SELECT max(season) - 1 AS l FROM ps),
firsts AS (SELECT player_name, min(season) AS f FROM ps GROUP BY player_name),
grid AS (SELECT fi.player_name, s.cs FROM firsts fi, bound, range(fi.f, bound.l + 1) s(cs) WHERE fi.f <= bound.l),
snap AS (SELECT g.player_name, g.cs,
                (SELECT CASE WHEN ps.pts > 20 THEN 'star' WHEN ps.pts > 15 THEN 'good' WHEN ps.pts > 10 THEN 'average'
                             ELSE 'bad' END
                 FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs
                 ORDER BY ps.season DESC LIMIT 1) AS scoring_class,
                EXISTS (SELECT 1 FROM ps WHERE ps.player_name = g.player_name AND ps.season = g.cs) AS is_active
         FROM grid g),
chg AS (SELECT *, CASE WHEN row_number() OVER w > 1
                        AND lag(scoring_class) OVER w IS NOT DISTINCT FROM scoring_class
                        AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active THEN 0 ELSE 1 END AS c
        FROM snap WINDOW w AS (PARTITION BY player_name ORDER BY cs)),
ver AS (SELECT *, sum(c) OVER (PARTITION BY player_name ORDER BY cs ROWS UNBOUNDED PRECEDING) AS v FROM chg)
SELECT player_name, any_value(scoring_class) AS scoring_class, any_value(is_active) AS is_active,
       CAST(min(cs) AS INTEGER) AS start_season, CAST(max(cs) AS INTEGER) AS end_season,
       CAST((SELECT l FROM bound) AS INTEGER) AS current_season
FROM ver GROUP BY player_name, v
