-- Per host and month, daily hits and distinct users, zero-filled.
WITH e AS (SELECT user_id, host, CAST(event_time AS DATE) AS d FROM web_events),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events),
hm AS (SELECT DISTINCT host, CAST(date_trunc('month', d) AS DATE) AS m FROM e),
cnt AS (SELECT host, d, count(*) AS n, count(DISTINCT user_id) AS u FROM e GROUP BY host, d),
grid AS (SELECT hm.host, hm.m,
                CAST(unnest(generate_series(hm.m, least(last_day(hm.m), hi.hi), INTERVAL 1 DAY)) AS DATE) AS d
         FROM hm, hi)
SELECT grid.m AS month, grid.host, list(COALESCE(cnt.n, 0) ORDER BY grid.d) AS hit_array,
       list(COALESCE(cnt.u, 0) ORDER BY grid.d) AS unique_visitors_array
FROM grid LEFT JOIN cnt USING (host, d) GROUP BY grid.host, grid.m
