-- Distinct UTC hit dates per host.
SELECT host, list_sort(list(DISTINCT CAST(event_time AS DATE))) AS host_activity_datelist,
       count(DISTINCT CAST(event_time AS DATE))::INTEGER AS n_days
FROM web_events GROUP BY host
