-- Hits with url, host and event time, plus the UTC date.
SELECT *, CAST(event_time AS DATE) AS event_date FROM web_events
WHERE url IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL
