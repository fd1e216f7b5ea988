-- Every yearly snapshot of the cumulative player table from a player-by-season grid.
WITH ps AS (SELECT DISTINCT * FROM player_seasons),
bound AS (SELECT max(season) AS l FROM ps),
firsts AS (SELECT player_name, min(season) AS f FROM ps GROUP BY player_name),
grid AS (SELECT fi.player_name, s.cs FROM firsts fi, bound, range(fi.f, bound.l + 1) s(cs)),
latest AS (SELECT g.player_name, g.cs, max(ps.season) AS last_season FROM grid g JOIN ps
             ON ps.player_name = g.player_name AND ps.season <= g.cs GROUP BY g.player_name, g.cs)
SELECT g.player_name,

       (SELECT height FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs AND height IS NOT NULL
        ORDER BY ps.season LIMIT 1) AS height,
       (SELECT college FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs AND college IS NOT NULL
        ORDER BY ps.season LIMIT 1) AS college,
       (SELECT country FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs AND country IS NOT NULL
        ORDER BY ps.season LIMIT 1) AS country,
       (SELECT draft_year FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs AND draft_year IS NOT NULL
        ORDER BY ps.season LIMIT 1) AS draft_year,
       (SELECT draft_round FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs AND draft_round IS NOT NULL
        ORDER BY ps.season LIMIT 1) AS draft_round,
       (SELECT draft_number FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs AND draft_number IS NOT NULL
        ORDER BY ps.season LIMIT 1) AS draft_number,
       (SELECT list({'season': season, 'pts': pts, 'ast': ast, 'reb': reb, 'weight': weight} ORDER BY season)
        FROM ps WHERE ps.player_name = g.player_name AND ps.season <= g.cs) AS seasons,
       (SELECT CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END FROM ps WHERE ps.player_name = g.player_name AND ps.season = l.last_season)
         AS scoring_class,
       CAST(g.cs - l.last_season AS INTEGER) AS years_since_last_active,
       l.last_season = g.cs AS is_active,
       CAST(g.cs AS INTEGER) AS current_season
FROM grid g JOIN latest l ON l.player_name = g.player_name AND l.cs = g.cs
