-- Users per week of first activity and age, and those active at exactly that age.
WITH act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events),
firsts AS (SELECT user_id, min(d) AS first FROM act GROUP BY user_id),
grid AS (SELECT f.user_id, f.first, CAST(unnest(generate_series(f.first, hi.hi, INTERVAL 1 DAY)) AS DATE) AS d FROM firsts f, hi)
SELECT CAST(date_trunc('week', g.first) AS DATE) AS cohort_week, CAST(date_diff('day', g.first, g.d) AS INTEGER) AS days_since_first_active,
       count(*) AS users, count(a.user_id) AS active_users, count(a.user_id)::DOUBLE / count(*) AS pct_active
FROM grid g LEFT JOIN act a ON a.user_id = g.user_id AND a.d = g.d GROUP BY 1, 2
