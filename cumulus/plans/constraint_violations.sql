-- One row per declared check with its violation count.
SELECT 'devices' AS table_name, 'duplicate_key' AS check_name, 'device_id' AS column_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT device_id FROM devices)) AS violations FROM devices
UNION ALL SELECT 'devices', 'null', 'browser_type', count(*) FILTER (WHERE browser_type IS NULL) FROM devices
UNION ALL SELECT 'devices', 'null', 'device_type', count(*) FILTER (WHERE device_type IS NULL) FROM devices
UNION ALL SELECT 'devices', 'null', 'os_type', count(*) FILTER (WHERE os_type IS NULL) FROM devices
UNION ALL SELECT 'player_seasons', 'duplicate_key', 'player_name,season',
                 count(*) - (SELECT count(*) FROM (SELECT DISTINCT player_name, season FROM player_seasons))
          FROM player_seasons
UNION ALL SELECT 'player_seasons', 'null', 'pts', count(*) FILTER (WHERE pts IS NULL) FROM player_seasons
UNION ALL SELECT 'player_seasons', 'null', 'gp', count(*) FILTER (WHERE gp IS NULL) FROM player_seasons
UNION ALL SELECT 'games', 'duplicate_key', 'game_id',
                 count(*) - (SELECT count(*) FROM (SELECT DISTINCT game_id FROM games)) FROM games
UNION ALL SELECT 'games', 'null', 'pts_home', count(*) FILTER (WHERE pts_home IS NULL) FROM games
UNION ALL SELECT 'games', 'null', 'pts_away', count(*) FILTER (WHERE pts_away IS NULL) FROM games
UNION ALL SELECT 'games', 'null', 'home_team_wins', count(*) FILTER (WHERE home_team_wins IS NULL) FROM games
UNION ALL SELECT 'game_details', 'duplicate_key', 'game_id,team_id,player_id',
                 count(*) - (SELECT count(*) FROM (SELECT DISTINCT game_id, team_id, player_id FROM game_details))
          FROM game_details
UNION ALL SELECT 'game_details', 'out_of_domain', 'start_position',
                 count(*) FILTER (WHERE start_position IS NOT NULL AND start_position NOT IN ('F', 'C', 'G'))
          FROM game_details
