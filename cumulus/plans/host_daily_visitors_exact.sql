-- Exact distinct visitors per host and day, the yardstick for the approximate counts.
SELECT host, CAST(event_time AS DATE) AS event_date, count(*) AS hits, count(DISTINCT user_id) AS approx_visitors
FROM web_events GROUP BY host, CAST(event_time AS DATE)
