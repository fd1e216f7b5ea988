-- March 2023 activity string per (user, browser).
WITH e AS (SELECT user_id, device_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL),
dev AS (SELECT DISTINCT device_id, browser_type FROM devices),
lab AS (SELECT DISTINCT e.user_id, COALESCE(dev.browser_type, 'Other') AS b, e.d
        FROM e LEFT JOIN dev ON e.device_id = dev.device_id),
per AS (SELECT user_id, b, list(d) AS ds FROM lab GROUP BY user_id, b)
SELECT user_id, b AS browser_type,
       array_to_string(list_transform(range(0, 31), lambda i: CASE WHEN list_contains(ds, DATE '2023-03-01' + CAST(i AS INTEGER))
                                                          THEN '1' ELSE '0' END), '') AS activity_bits,
       CAST(len(list_filter(ds, lambda x: x BETWEEN DATE '2023-03-01' AND DATE '2023-03-31')) AS INTEGER) AS days_active
FROM per
