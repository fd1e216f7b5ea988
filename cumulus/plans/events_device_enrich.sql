-- Every hit with the attributes of each distinct device row of its device_id, or NULLs.
SELECT e.url, e.referrer, e.user_id, e.device_id, e.host, e.event_time, CAST(e.event_time AS DATE) AS event_date,
       d.browser_type AS browser_family, d.os_type AS os_family, d.device_type
FROM web_events e LEFT JOIN (SELECT DISTINCT * FROM devices) d ON e.device_id = d.device_id
