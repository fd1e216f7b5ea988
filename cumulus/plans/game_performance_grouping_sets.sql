-- The three groupings as separate aggregates over box scores joined to games.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
                                 ORDER BY pts DESC NULLS LAST, team_abbreviation ASC NULLS LAST, team_city ASC NULLS LAST, player_name ASC NULLS LAST, nickname ASC NULLS LAST, start_position ASC NULLS LAST, comment ASC NULLS LAST, min ASC NULLS LAST, fgm ASC NULLS LAST, fga ASC NULLS LAST, fg_pct ASC NULLS LAST, fg3m ASC NULLS LAST, fg3a ASC NULLS LAST, fg3_pct ASC NULLS LAST, ftm ASC NULLS LAST, fta ASC NULLS LAST, ft_pct ASC NULLS LAST, oreb ASC NULLS LAST, dreb ASC NULLS LAST, reb ASC NULLS LAST, ast ASC NULLS LAST, stl ASC NULLS LAST, blk ASC NULLS LAST, turnovers ASC NULLS LAST, pf ASC NULLS LAST, plus_minus ASC NULLS LAST) AS rn
    FROM game_details) WHERE rn = 1), g AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NULL), game_date_est ASC NULLS LAST, game_status_text ASC NULLS LAST, home_team_id ASC NULLS LAST, visitor_team_id ASC NULLS LAST, season ASC NULLS LAST, team_id_home ASC NULLS LAST, pts_home ASC NULLS LAST, fg_pct_home ASC NULLS LAST, ft_pct_home ASC NULLS LAST, fg3_pct_home ASC NULLS LAST, ast_home ASC NULLS LAST, reb_home ASC NULLS LAST, team_id_away ASC NULLS LAST, pts_away ASC NULLS LAST, fg_pct_away ASC NULLS LAST, ft_pct_away ASC NULLS LAST, fg3_pct_away ASC NULLS LAST, ast_away ASC NULLS LAST, reb_away ASC NULLS LAST, home_team_wins ASC NULLS LAST) AS rn
    FROM games) WHERE rn = 1),
j AS (SELECT d.player_id, d.team_id, g.season, d.game_id, d.pts,
             (d.team_id = g.home_team_id AND g.home_team_wins = 1)
             OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0) AS won
      FROM dedup d JOIN g ON d.game_id = g.game_id)
SELECT 'player_team' AS aggregation_level, player_id, team_id, CAST(NULL AS INTEGER) AS season,
       COALESCE(sum(CAST(pts AS DOUBLE)), 0)::DOUBLE AS total_points, count(DISTINCT game_id) AS games_played,
       count(DISTINCT game_id) FILTER (WHERE won) AS wins
FROM j GROUP BY player_id, team_id
UNION ALL
SELECT 'player_season', player_id, NULL, season, COALESCE(sum(CAST(pts AS DOUBLE)), 0)::DOUBLE,
       count(DISTINCT game_id), count(DISTINCT game_id) FILTER (WHERE won)
FROM j GROUP BY player_id, season
UNION ALL
SELECT 'team', NULL, team_id, NULL, COALESCE(sum(CAST(pts AS DOUBLE)), 0)::DOUBLE,
       count(DISTINCT game_id), count(DISTINCT game_id) FILTER (WHERE won)
FROM j GROUP BY team_id
