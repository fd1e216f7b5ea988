-- Seven-day hits and day 8-14 retention after the first exposure, per variant.
WITH assign AS (
  SELECT user_id, bucket,
         CASE WHEN bucket < 5000 THEN 'control' ELSE 'treatment' END AS variant,
         CASE WHEN bucket < 5000 THEN 'blue' ELSE 'green' END AS button_color
  FROM (SELECT user_id,
               CAST(CAST('0x' || substr(md5('pricing_page_test:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT)
                    % 10000 AS INTEGER) AS bucket
        FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL))), exposure AS (SELECT user_id, min(event_time) AS t0 FROM web_events
                 WHERE user_id IS NOT NULL AND url = '/pricing' GROUP BY user_id),
per AS (SELECT x.user_id,
               count(w.event_time) FILTER (WHERE w.event_time > x.t0 AND w.event_time <= x.t0 + INTERVAL 7 DAY) AS h,
               max(CASE WHEN date_diff('day', CAST(x.t0 AS DATE), CAST(w.event_time AS DATE)) BETWEEN 8 AND 14
                        THEN 1 ELSE 0 END) AS ret
        FROM exposure x LEFT JOIN web_events w ON w.user_id = x.user_id GROUP BY x.user_id)
SELECT a.variant, count(*) AS exposed_users, avg(h)::DOUBLE AS mean_hits_7d, var_samp(h)::DOUBLE AS var_hits_7d,
       avg(ret)::DOUBLE AS retention_d8_14
FROM per JOIN assign a USING (user_id) GROUP BY a.variant
