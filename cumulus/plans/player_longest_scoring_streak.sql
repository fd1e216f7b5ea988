-- Longest island of consecutive games with more than 10 points.
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
                                 ORDER BY pts DESC NULLS LAST, team_abbreviation ASC NULLS LAST, team_city ASC NULLS LAST, player_name ASC NULLS LAST, nickname ASC NULLS LAST, start_position ASC NULLS LAST, comment ASC NULLS LAST, min ASC NULLS LAST, fgm ASC NULLS LAST, fga ASC NULLS LAST, fg_pct ASC NULLS LAST, fg3m ASC NULLS LAST, fg3a ASC NULLS LAST, fg3_pct ASC NULLS LAST, ftm ASC NULLS LAST, fta ASC NULLS LAST, ft_pct ASC NULLS LAST, oreb ASC NULLS LAST, dreb ASC NULLS LAST, reb ASC NULLS LAST, ast ASC NULLS LAST, stl ASC NULLS LAST, blk ASC NULLS LAST, turnovers ASC NULLS LAST, pf ASC NULLS LAST, plus_minus ASC NULLS LAST) AS rn
    FROM game_details) WHERE rn = 1), g AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY (home_team_wins IS NULL), game_date_est ASC NULLS LAST, game_status_text ASC NULLS LAST, home_team_id ASC NULLS LAST, visitor_team_id ASC NULLS LAST, season ASC NULLS LAST, team_id_home ASC NULLS LAST, pts_home ASC NULLS LAST, fg_pct_home ASC NULLS LAST, ft_pct_home ASC NULLS LAST, fg3_pct_home ASC NULLS LAST, ast_home ASC NULLS LAST, reb_home ASC NULLS LAST, team_id_away ASC NULLS LAST, pts_away ASC NULLS LAST, fg_pct_away ASC NULLS LAST, ft_pct_away ASC NULLS LAST, fg3_pct_away ASC NULLS LAST, ast_away ASC NULLS LAST, reb_away ASC NULLS LAST, home_team_wins ASC NULLS LAST) AS rn
    FROM games) WHERE rn = 1),
o AS (SELECT d.player_id, d.pts > 10 AS ok,
             row_number() OVER (PARTITION BY d.player_id ORDER BY g.game_date_est ASC NULLS LAST, d.game_id, d.team_id) AS rn
      FROM dedup d JOIN g ON d.game_id = g.game_id),
isl AS (SELECT player_id, rn - row_number() OVER (PARTITION BY player_id ORDER BY rn) AS grp FROM o WHERE ok),
lens AS (SELECT player_id, count(*) AS len FROM isl GROUP BY player_id, grp),
tot AS (SELECT player_id, count(*) AS games FROM o GROUP BY player_id)
SELECT tot.player_id, COALESCE(max(lens.len), 0)::INTEGER AS longest_streak, tot.games
FROM tot LEFT JOIN lens USING (player_id) GROUP BY tot.player_id, tot.games
