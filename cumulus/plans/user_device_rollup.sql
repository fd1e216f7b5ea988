-- Per user: hits, busiest device, sorted devices and hosts.
WITH e AS (SELECT * FROM web_events WHERE user_id IS NOT NULL),
per_device AS (SELECT user_id, device_id, count(*) AS n FROM e GROUP BY user_id, device_id),
agg AS (SELECT user_id, sum(n)::BIGINT AS total_hits, max(n) AS max_device_hits FROM per_device GROUP BY user_id),
devs AS (SELECT user_id, list_sort(list(DISTINCT device_id) FILTER (WHERE device_id IS NOT NULL)) AS devices
         FROM e GROUP BY user_id),
hosts AS (SELECT user_id, list_sort(list(DISTINCT host)) AS hosts FROM e GROUP BY user_id)
SELECT a.user_id, a.total_hits, a.max_device_hits, COALESCE(d.devices, []) AS devices, h.hosts,
       len(COALESCE(d.devices, []))::INTEGER AS n_devices
FROM agg a JOIN devs d USING (user_id) JOIN hosts h USING (user_id)
