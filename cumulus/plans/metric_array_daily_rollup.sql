-- Hits with a user per calendar day of every loaded month, with the month's users.
WITH e AS (SELECT user_id, host, CAST(event_time AS DATE) AS d FROM web_events),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events),
b AS (SELECT min(CAST(event_time AS DATE)) AS lo, max(CAST(event_time AS DATE)) AS hi FROM web_events),
days AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM b),
mu AS (SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(DISTINCT user_id) AS n FROM e
       WHERE user_id IS NOT NULL GROUP BY 1),
per_day AS (SELECT d, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY d)
SELECT 'site_hits' AS metric_name, days.d AS metric_date, COALESCE(per_day.n, 0) AS total_value, mu.n AS n_users
FROM days JOIN mu ON mu.m = CAST(date_trunc('month', days.d) AS DATE) LEFT JOIN per_day USING (d)
