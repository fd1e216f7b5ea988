-- Sign-ups within a day after the first pricing-page hit, per variant.
WITH assign AS (
  SELECT user_id, bucket,
         CASE WHEN bucket < 5000 THEN 'control' ELSE 'treatment' END AS variant,
         CASE WHEN bucket < 5000 THEN 'blue' ELSE 'green' END AS button_color
  FROM (SELECT user_id,
               CAST(CAST('0x' || substr(md5('pricing_page_test:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT)
                    % 10000 AS INTEGER) AS bucket
        FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL))), exposure AS (SELECT user_id, min(event_time) AS t0 FROM web_events
                 WHERE user_id IS NOT NULL AND url = '/pricing' GROUP BY user_id),
conv AS (SELECT DISTINCT x.user_id FROM exposure x JOIN web_events w
           ON w.user_id = x.user_id AND w.url = '/signup' AND w.event_time > x.t0
          AND w.event_time <= x.t0 + INTERVAL 24 HOUR)
SELECT a.variant, count(*) AS exposed_users, count(conv.user_id) AS converted_users,
       CAST(count(conv.user_id) AS DOUBLE) / count(*) AS conversion_rate
FROM exposure JOIN assign a USING (user_id) LEFT JOIN conv USING (user_id) GROUP BY a.variant
