-- One vertex per game with points, season and winner as text.
WITH g AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NULL), game_date_est ASC NULLS LAST, game_status_text ASC NULLS LAST, home_team_id ASC NULLS LAST, visitor_team_id ASC NULLS LAST, season ASC NULLS LAST, team_id_home ASC NULLS LAST, pts_home ASC NULLS LAST, fg_pct_home ASC NULLS LAST, ft_pct_home ASC NULLS LAST, fg3_pct_home ASC NULLS LAST, ast_home ASC NULLS LAST, reb_home ASC NULLS LAST, team_id_away ASC NULLS LAST, pts_away ASC NULLS LAST, fg_pct_away ASC NULLS LAST, ft_pct_away ASC NULLS LAST, fg3_pct_away ASC NULLS LAST, ast_away ASC NULLS LAST, reb_away ASC NULLS LAST, home_team_wins ASC NULLS LAST) AS rn
    FROM games) WHERE rn = 1)
SELECT game_id AS identifier, 'game' AS type,
       MAP {'pts_home': CASE WHEN pts_home IS NULL THEN NULL WHEN pts_home = floor(pts_home) THEN CAST(CAST(pts_home AS BIGINT) AS VARCHAR) ELSE CAST(pts_home AS VARCHAR) END, 'pts_away': CASE WHEN pts_away IS NULL THEN NULL WHEN pts_away = floor(pts_away) THEN CAST(CAST(pts_away AS BIGINT) AS VARCHAR) ELSE CAST(pts_away AS VARCHAR) END, 'season': CAST(season AS VARCHAR),
            'winning_team': CAST(CASE WHEN home_team_wins = 1 THEN home_team_id
                                      WHEN home_team_wins = 0 THEN visitor_team_id END AS VARCHAR)} AS properties
FROM g
