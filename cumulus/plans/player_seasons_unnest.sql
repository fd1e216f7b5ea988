-- The latest snapshot's history holds exactly the distinct played seasons.
SELECT DISTINCT player_name, season, pts, ast, reb, weight FROM player_seasons
