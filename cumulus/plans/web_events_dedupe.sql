-- Distinct hits.
SELECT DISTINCT * FROM web_events
