-- One vertex per team with its attributes as text.
WITH t AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY nickname ASC NULLS LAST,
               abbreviation ASC NULLS LAST, city ASC NULLS LAST, arena ASC NULLS LAST,
               yearfounded ASC NULLS LAST) AS rn FROM teams) WHERE rn = 1)
SELECT team_id AS identifier, 'team' AS type,
       MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
            'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM t
