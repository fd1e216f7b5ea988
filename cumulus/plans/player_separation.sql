-- Breadth-first search over the links between players of one game and team.
WITH RECURSIVE m AS (SELECT DISTINCT player_id, game_id, team_id FROM game_details WHERE player_id IS NOT NULL),
link AS (SELECT DISTINCT a.player_id AS a, b.player_id AS b FROM m a JOIN m b USING (game_id, team_id) WHERE a.player_id <> b.player_id),
start AS (SELECT player_id FROM m GROUP BY 1 ORDER BY count(DISTINCT game_id) DESC, player_id LIMIT 1),
walk(player_id, distance) AS (SELECT player_id, 0 FROM start UNION
  SELECT link.b, walk.distance + 1 FROM walk JOIN link ON link.a = walk.player_id WHERE walk.distance < 12)
SELECT p.player_id, CAST(min(w.distance) AS INTEGER) AS distance, (SELECT count(*) FROM link WHERE link.a = p.player_id) AS teammates
FROM (SELECT DISTINCT player_id FROM m) p LEFT JOIN walk w USING (player_id) GROUP BY p.player_id
