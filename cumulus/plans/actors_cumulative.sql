-- Every yearly snapshot of the cumulative actor table from an actor-by-year grid.
WITH f AS (SELECT * FROM actor_films WHERE year IS NOT NULL),
names AS (SELECT actorid, min(actor) AS actor FROM f GROUP BY actorid),
yearly AS (SELECT actorid, year,
                  CASE WHEN avg(rating) > 8 THEN 'star' WHEN avg(rating) > 7 THEN 'good'
                       WHEN avg(rating) > 6 THEN 'average' ELSE 'bad' END AS q
           FROM f GROUP BY actorid, year),
firsts AS (SELECT actorid, min(year) AS fy FROM f GROUP BY actorid),
bound AS (SELECT max(year) AS y FROM f),
grid AS (SELECT fi.actorid, s.cy FROM firsts fi, bound, range(fi.fy, bound.y + 1) s(cy))
SELECT g.actorid, n.actor,
       (SELECT list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
                    ORDER BY year, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST, filmid NULLS FIRST)
        FROM f WHERE f.actorid = g.actorid AND f.year <= g.cy) AS films,
       (SELECT q FROM yearly y WHERE y.actorid = g.actorid AND y.year <= g.cy ORDER BY y.year DESC LIMIT 1)
         AS quality_class,
       EXISTS (SELECT 1 FROM yearly y WHERE y.actorid = g.actorid AND y.year = g.cy) AS is_active,
       CAST(g.cy AS INTEGER) AS current_year
FROM grid g JOIN names n USING (actorid)
