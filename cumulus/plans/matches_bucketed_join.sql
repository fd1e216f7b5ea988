-- The same rows as the bucketed join, with plain joins.
WITH md AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, player_gamertag
                                 ORDER BY total_xp DESC NULLS LAST, previous_spartan_rank ASC NULLS LAST, spartan_rank ASC NULLS LAST, previous_total_xp ASC NULLS LAST, player_total_kills ASC NULLS LAST, player_total_deaths ASC NULLS LAST, player_total_assists ASC NULLS LAST, team_id ASC NULLS LAST, did_win ASC NULLS LAST, player_finished ASC NULLS LAST) AS rn
    FROM match_details) WHERE rn = 1),
medals AS (SELECT match_id, player_gamertag, sum(COALESCE("count", 0)) AS n
           FROM (SELECT DISTINCT * FROM medal_awards) GROUP BY match_id, player_gamertag)
SELECT md.match_id, md.player_gamertag, m.mapid, m.playlist_id, m.completion_date, md.player_total_kills,
       md.player_total_deaths, COALESCE(medals.n, 0)::BIGINT AS medals_earned
FROM md JOIN matches m ON m.match_id = md.match_id
LEFT JOIN medals ON medals.match_id = md.match_id AND medals.player_gamertag = md.player_gamertag
