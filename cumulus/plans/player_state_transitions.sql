-- One row per player and season from the first season to the latest overall, labelled by activity change.
WITH ps AS (SELECT DISTINCT player_name, season FROM player_seasons),
bounds AS (SELECT player_name, min(season) AS first_season FROM ps GROUP BY player_name),
last_season AS (SELECT max(season) AS l FROM ps),
grid AS (SELECT b.player_name, s.season AS current_season
         FROM bounds b, last_season, range(b.first_season, last_season.l + 1) s(season)),
flags AS (SELECT g.player_name, g.current_season, ps.season IS NOT NULL AS is_active
          FROM grid g LEFT JOIN ps ON ps.player_name = g.player_name AND ps.season = g.current_season)
SELECT player_name, current_season, is_active,
       CASE WHEN lag(is_active) OVER w IS NULL THEN 'New'
            WHEN lag(is_active) OVER w AND NOT is_active THEN 'Retired'
            WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
            WHEN is_active THEN 'Returned from Retirement'
            ELSE 'Stayed Retired' END AS state
FROM flags
WINDOW w AS (PARTITION BY player_name ORDER BY current_season)
