-- Every hit with its UTC date.
SELECT *, CAST(event_time AS DATE) AS event_date FROM web_events
