-- Wins in the trailing 90 games of each team, maximised.
WITH g AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NULL), game_date_est ASC NULLS LAST, game_status_text ASC NULLS LAST, home_team_id ASC NULLS LAST, visitor_team_id ASC NULLS LAST, season ASC NULLS LAST, team_id_home ASC NULLS LAST, pts_home ASC NULLS LAST, fg_pct_home ASC NULLS LAST, ft_pct_home ASC NULLS LAST, fg3_pct_home ASC NULLS LAST, ast_home ASC NULLS LAST, reb_home ASC NULLS LAST, team_id_away ASC NULLS LAST, pts_away ASC NULLS LAST, fg_pct_away ASC NULLS LAST, ft_pct_away ASC NULLS LAST, fg3_pct_away ASC NULLS LAST, ast_away ASC NULLS LAST, reb_away ASC NULLS LAST, home_team_wins ASC NULLS LAST) AS rn
    FROM games) WHERE rn = 1),
sides AS (
  SELECT home_team_id AS team_id, game_date_est, game_id, CAST(home_team_wins = 1 AS INTEGER) AS win
  FROM g WHERE home_team_wins IS NOT NULL
  UNION ALL
  SELECT visitor_team_id, game_date_est, game_id, CAST(home_team_wins = 0 AS INTEGER)
  FROM g WHERE home_team_wins IS NOT NULL),
r AS (SELECT team_id, sum(win) OVER (PARTITION BY team_id ORDER BY game_date_est ASC NULLS LAST, game_id
                                     ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s FROM sides WHERE team_id IS NOT NULL)
SELECT team_id, max(s)::INTEGER AS max_wins_90, count(*) AS games FROM r GROUP BY team_id
