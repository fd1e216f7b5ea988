-- 32-day activity mask as of 2023-03-31 from a join of users with their active days in the window.
WITH act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events
             WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) <= DATE '2023-03-31'),
users AS (SELECT DISTINCT user_id FROM act),
win AS (SELECT user_id, date_diff('day', d, DATE '2023-03-31') AS k FROM act
        WHERE date_diff('day', d, DATE '2023-03-31') BETWEEN 0 AND 31)
SELECT u.user_id,
       COALESCE(sum(CAST(pow(2, 31 - w.k) AS BIGINT)), 0)::BIGINT AS datelist_int,
       count(w.k)::INTEGER AS l32,
       (count(w.k) FILTER (WHERE w.k <= 6))::INTEGER AS l7,
       count(w.k) > 0 AS monthly_active,
       count(w.k) FILTER (WHERE w.k <= 6) > 0 AS weekly_active,
       count(w.k) FILTER (WHERE w.k BETWEEN 7 AND 13) > 0 AS weekly_active_previous_week,
       DATE '2023-03-31' AS date
FROM users u LEFT JOIN win w USING (user_id) GROUP BY u.user_id
