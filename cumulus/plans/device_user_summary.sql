-- Per distinct (device, device type) seen in the hits: sorted users and hits.
WITH dev AS (SELECT DISTINCT device_id, device_type FROM devices WHERE device_id IN (SELECT device_id FROM web_events)),
per AS (SELECT device_id, COALESCE(list_sort(list(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL)), []) AS users,
               count(*) AS hits FROM web_events GROUP BY device_id)
SELECT dev.device_id, dev.device_type, per.users, len(per.users)::INTEGER AS n_users, per.hits
FROM dev JOIN per USING (device_id)
