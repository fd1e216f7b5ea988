-- Browser-labelled distinct dates per user as a map.
WITH e AS (SELECT user_id, device_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL),
dev AS (SELECT DISTINCT device_id, browser_type FROM devices),
lab AS (SELECT DISTINCT e.user_id, COALESCE(dev.browser_type, 'Other') AS b, e.d
        FROM e LEFT JOIN dev ON e.device_id = dev.device_id),
per AS (SELECT user_id, b, list_sort(list(d)) AS ds FROM lab GROUP BY user_id, b)
SELECT user_id, map_from_entries(list((b, ds) ORDER BY b)) AS device_activity_datelist,
       CAST(count(*) AS INTEGER) AS n_browsers
FROM per GROUP BY user_id
