-- DAU, WAU and MAU by joining every day of the span with the activity of the trailing 30 days.
WITH act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL),
bounds AS (SELECT min(CAST(event_time AS DATE)) AS lo, max(CAST(event_time AS DATE)) AS hi FROM web_events),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)
SELECT days.date,
       count(DISTINCT act.user_id) FILTER (WHERE act.d = days.date) AS dau,
       count(DISTINCT act.user_id) FILTER (WHERE act.d >= days.date - 6) AS wau,
       count(DISTINCT act.user_id) AS mau
FROM days LEFT JOIN act ON act.d BETWEEN days.date - 29 AND days.date
GROUP BY days.date
