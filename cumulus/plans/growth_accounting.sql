-- Lifecycle rows from a user-by-day grid joined to all earlier activity.
WITH act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events),
firsts AS (SELECT user_id, min(d) AS first FROM act GROUP BY user_id),
grid AS (SELECT f.user_id, f.first, CAST(unnest(generate_series(f.first, hi.hi, INTERVAL 1 DAY)) AS DATE) AS date
         FROM firsts f, hi),
st AS (SELECT g.user_id, g.first, g.date, max(a.d) AS last_active,
              max(a.d) FILTER (WHERE a.d < g.date) AS prev_active, list_sort(list(a.d)) AS dates_active
       FROM grid g JOIN act a ON a.user_id = g.user_id AND a.d <= g.date GROUP BY g.user_id, g.first, g.date),
lab AS (SELECT *, last_active = date AS active, date_diff('day', prev_active, date) AS gap FROM st),
states AS (
  SELECT user_id, first, last_active, date, dates_active,
         CASE WHEN date = first THEN 'New' WHEN active AND gap = 1 THEN 'Retained' WHEN active THEN 'Resurrected'
              WHEN gap = 1 THEN 'Churned' ELSE 'Stale' END AS daily,
         CASE WHEN date = first THEN 'New' WHEN active AND gap <= 7 THEN 'Retained' WHEN active THEN 'Resurrected'
              WHEN gap <= 7 THEN 'Retained' WHEN gap = 8 THEN 'Churned' ELSE 'Stale' END AS weekly
  FROM lab)
SELECT user_id, first AS first_active_date, last_active AS last_active_date, daily AS daily_active_state,
       weekly AS weekly_active_state, dates_active, date
FROM states
