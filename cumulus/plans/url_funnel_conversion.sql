-- Funnel by self-join: each hit against the same user's strictly later hits of the same UTC day.
WITH hits AS (SELECT DISTINCT user_id, event_time, url FROM web_events WHERE user_id IS NOT NULL),
later AS (
  SELECT a.user_id, a.event_time, a.url, bool_or(b.url = '/api/v1/user') AS converted
  FROM hits a JOIN hits b
    ON a.user_id = b.user_id AND CAST(a.event_time AS DATE) = CAST(b.event_time AS DATE)
   AND b.event_time > a.event_time
  GROUP BY a.user_id, a.event_time, a.url)
SELECT url, count(*) AS hits, avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END)::DOUBLE AS conversion_rate
FROM later GROUP BY url
HAVING avg(CASE WHEN converted THEN 1.0 ELSE 0.0 END) > 0 AND count(*) > 100
