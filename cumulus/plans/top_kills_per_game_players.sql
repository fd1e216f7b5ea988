-- Highest average kills per match, ranked with the gamertag as tie-break.
WITH md AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, player_gamertag
                                 ORDER BY total_xp DESC NULLS LAST, previous_spartan_rank ASC NULLS LAST, spartan_rank ASC NULLS LAST, previous_total_xp ASC NULLS LAST, player_total_kills ASC NULLS LAST, player_total_deaths ASC NULLS LAST, player_total_assists ASC NULLS LAST, team_id ASC NULLS LAST, did_win ASC NULLS LAST, player_finished ASC NULLS LAST) AS rn
    FROM match_details) WHERE rn = 1),
per AS (SELECT player_gamertag, avg(CAST(player_total_kills AS DOUBLE)) AS avg_kills, count(*) AS matches
        FROM md GROUP BY player_gamertag)
SELECT CAST(row_number() OVER (ORDER BY avg_kills DESC NULLS LAST, player_gamertag) AS INTEGER) AS rank,
       player_gamertag, avg_kills, matches
FROM per QUALIFY rank <= 10
