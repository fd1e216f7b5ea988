-- Per user and month, daily hit counts with NULL for idle days, as of the month's last loaded day.
WITH e AS (SELECT user_id, host, CAST(event_time AS DATE) AS d FROM web_events),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events),
um AS (SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS m, min(d) AS first_found FROM e
       WHERE user_id IS NOT NULL GROUP BY 1, 2),
cnt AS (SELECT user_id, d, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY user_id, d),
grid AS (SELECT um.user_id, um.m, um.first_found, least(last_day(um.m), hi.hi) AS part,
                CAST(unnest(generate_series(um.m, least(last_day(um.m), hi.hi), INTERVAL 1 DAY)) AS DATE) AS d
         FROM um, hi)
SELECT grid.user_id, list(cnt.n ORDER BY grid.d) AS hit_array, grid.m AS month_start,
       grid.first_found AS first_found_date, CAST(grid.part AS DATE) AS date_partition
FROM grid LEFT JOIN cnt USING (user_id, d) GROUP BY grid.user_id, grid.m, grid.first_found, grid.part
