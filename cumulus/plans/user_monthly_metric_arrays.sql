-- Per user and month, daily hit counts from the month's first day to its end or the last day loaded.
WITH e AS (SELECT user_id, host, CAST(event_time AS DATE) AS d FROM web_events),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events),
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS m FROM e WHERE user_id IS NOT NULL),
cnt AS (SELECT user_id, d, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY user_id, d),
grid AS (SELECT um.user_id, um.m,
                CAST(unnest(generate_series(um.m, least(last_day(um.m), hi.hi), INTERVAL 1 DAY)) AS DATE) AS d
         FROM um, hi)
SELECT grid.user_id, grid.m AS month_start, 'site_hits' AS metric_name,
       list(COALESCE(cnt.n, 0) ORDER BY grid.d) AS metric_array
FROM grid LEFT JOIN cnt USING (user_id, d) GROUP BY grid.user_id, grid.m
