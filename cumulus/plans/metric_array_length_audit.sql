-- Every user-month row of a month has one slot per loaded day.
WITH e AS (SELECT user_id, host, CAST(event_time AS DATE) AS d FROM web_events),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events),
mu AS (SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(DISTINCT user_id) AS n FROM e
       WHERE user_id IS NOT NULL GROUP BY 1)
SELECT m AS month_start,
       CAST(CASE WHEN last_day(m) <= hi THEN day(last_day(m)) ELSE date_diff('day', m, hi) + 1 END AS INTEGER)
         AS array_length,
       n AS n_rows
FROM mu, hi
