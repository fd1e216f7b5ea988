-- Versions of (quality class, active) over an actor-by-year grid, as of the year before the latest.
WITH f AS (SELECT * FROM actor_films WHERE year IS NOT NULL),
names AS (SELECT actorid, min(actor) AS actor FROM f GROUP BY actorid),
yearly AS (SELECT actorid, year,
                  CASE WHEN avg(rating) > 8 THEN 'star' WHEN avg(rating) > 7 THEN 'good'
                       WHEN avg(rating) > 6 THEN 'average' ELSE 'bad' END AS q
           FROM f GROUP BY actorid, year),
firsts AS (SELECT actorid, min(year) AS fy FROM f GROUP BY actorid),
bound AS (SELECT max(year) - 1 AS y FROM f),
grid AS (SELECT fi.actorid, s.cy FROM firsts fi, bound, range(fi.fy, bound.y + 1) s(cy) WHERE fi.fy <= bound.y),
snap AS (SELECT g.actorid, g.cy,
                (SELECT q FROM yearly y WHERE y.actorid = g.actorid AND y.year <= g.cy ORDER BY y.year DESC LIMIT 1)
                  AS quality_class,
                EXISTS (SELECT 1 FROM yearly y WHERE y.actorid = g.actorid AND y.year = g.cy) AS is_active
         FROM grid g),
chg AS (SELECT *, CASE WHEN row_number() OVER w > 1
                        AND lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                        AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active THEN 0 ELSE 1 END AS c
        FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY cy)),
ver AS (SELECT *, sum(c) OVER (PARTITION BY actorid ORDER BY cy ROWS UNBOUNDED PRECEDING) AS v FROM chg)
SELECT ver.actorid, names.actor, any_value(quality_class) AS quality_class, any_value(is_active) AS is_active,
       CAST(min(cy) AS INTEGER) AS start_date, CAST(max(cy) AS INTEGER) AS end_date,
       CAST((SELECT y FROM bound) AS INTEGER) AS current_year
FROM ver JOIN names USING (actorid) GROUP BY ver.actorid, names.actor, v
