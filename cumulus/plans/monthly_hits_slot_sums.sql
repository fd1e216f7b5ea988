-- Hits with a user on 2023-03-01, 03-02 and 03-03.
WITH e AS (SELECT user_id, host, CAST(event_time AS DATE) AS d FROM web_events),
hi AS (SELECT max(CAST(event_time AS DATE)) AS hi FROM web_events)
SELECT DATE '2023-03-01' AS month_start,
       count(*) FILTER (WHERE d = DATE '2023-03-01') AS num_hits_first_day,
       count(*) FILTER (WHERE d = DATE '2023-03-02') AS num_hits_second_day,
       count(*) FILTER (WHERE d = DATE '2023-03-03') AS num_hits_third_day
FROM e WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-03-01' AND DATE '2023-03-03'
HAVING count(*) > 0
