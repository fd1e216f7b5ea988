-- The final snapshot equals the distinct hit dates per host, stamped with the last day.
SELECT host, list_sort(list(DISTINCT CAST(event_time AS DATE))) AS host_activity_datelist,
       (SELECT max(CAST(event_time AS DATE)) FROM web_events) AS current_date
FROM web_events GROUP BY host
