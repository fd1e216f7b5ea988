-- Hits per page, those that end a user's day and those with a later hit on the conversion endpoint that day.
WITH h AS (SELECT DISTINCT user_id, event_time, url FROM web_events WHERE user_id IS NOT NULL),
flagged AS (
  SELECT h.url,
         NOT EXISTS (SELECT 1 FROM h n WHERE n.user_id = h.user_id AND CAST(n.event_time AS DATE) = CAST(h.event_time AS DATE)
                     AND n.event_time > h.event_time) AS is_exit,
         EXISTS (SELECT 1 FROM h n WHERE n.user_id = h.user_id AND CAST(n.event_time AS DATE) = CAST(h.event_time AS DATE)
                 AND n.event_time > h.event_time AND n.url = '/api/v1/user') AS converts
  FROM h)
SELECT url, count(*) AS hits, count(*) FILTER (is_exit) AS exits, count(*) FILTER (converts) AS conversions,
       count(*) FILTER (is_exit)::DOUBLE / count(*) AS exit_rate, count(*) FILTER (converts)::DOUBLE / count(*) AS conversion_rate
FROM flagged GROUP BY url
