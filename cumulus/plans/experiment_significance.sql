-- Lift, pooled z for conversion and Welch t for seven-day hits.
WITH assign AS (
  SELECT user_id, bucket,
         CASE WHEN bucket < 5000 THEN 'control' ELSE 'treatment' END AS variant,
         CASE WHEN bucket < 5000 THEN 'blue' ELSE 'green' END AS button_color
  FROM (SELECT user_id,
               CAST(CAST('0x' || substr(md5('pricing_page_test:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT)
                    % 10000 AS INTEGER) AS bucket
        FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL))),
exposure AS (SELECT user_id, min(event_time) AS t0 FROM web_events
                 WHERE user_id IS NOT NULL AND url = '/pricing' GROUP BY user_id),
conv AS (SELECT DISTINCT x.user_id FROM exposure x JOIN web_events w
           ON w.user_id = x.user_id AND w.url = '/signup' AND w.event_time > x.t0
          AND w.event_time <= x.t0 + INTERVAL 24 HOUR),
conv_out AS (SELECT a.variant, count(*) AS exposed_users, count(conv.user_id) AS converted_users,
       CAST(count(conv.user_id) AS DOUBLE) / count(*) AS conversion_rate
FROM exposure JOIN assign a USING (user_id) LEFT JOIN conv USING (user_id) GROUP BY a.variant),
per AS (SELECT x.user_id,
               count(w.event_time) FILTER (WHERE w.event_time > x.t0 AND w.event_time <= x.t0 + INTERVAL 7 DAY) AS h,
               max(CASE WHEN date_diff('day', CAST(x.t0 AS DATE), CAST(w.event_time AS DATE)) BETWEEN 8 AND 14
                        THEN 1 ELSE 0 END) AS ret
        FROM exposure x LEFT JOIN web_events w ON w.user_id = x.user_id GROUP BY x.user_id),
kpi_out AS (SELECT a.variant, count(*) AS exposed_users, avg(h)::DOUBLE AS mean_hits_7d, var_samp(h)::DOUBLE AS var_hits_7d,
       avg(ret)::DOUBLE AS retention_d8_14
FROM per JOIN assign a USING (user_id) GROUP BY a.variant),
c AS (SELECT max(exposed_users) FILTER (WHERE variant = 'control') AS n_c,
             max(exposed_users) FILTER (WHERE variant = 'treatment') AS n_t,
             max(converted_users) FILTER (WHERE variant = 'control') AS x_c,
             max(converted_users) FILTER (WHERE variant = 'treatment') AS x_t FROM conv_out),
r AS (SELECT CAST(x_c AS DOUBLE) / NULLIF(n_c, 0) AS p_c, CAST(x_t AS DOUBLE) / NULLIF(n_t, 0) AS p_t,
             CAST(x_c + x_t AS DOUBLE) / NULLIF(n_c + n_t, 0) AS p, n_c, n_t FROM c),
k AS (SELECT max(mean_hits_7d) FILTER (WHERE variant = 'control') AS m_c,
             max(mean_hits_7d) FILTER (WHERE variant = 'treatment') AS m_t,
             max(var_hits_7d) FILTER (WHERE variant = 'control') AS v_c,
             max(var_hits_7d) FILTER (WHERE variant = 'treatment') AS v_t,
             max(exposed_users) FILTER (WHERE variant = 'control') AS n_c,
             max(exposed_users) FILTER (WHERE variant = 'treatment') AS n_t FROM kpi_out)
SELECT 'conversion_rate' AS metric_name, 'treatment' AS variant, p_c AS control_value, p_t AS variant_value,
       p_t / NULLIF(p_c, 0) - 1 AS lift,
       (p_t - p_c) / NULLIF(sqrt(p * (1 - p) * (1.0 / NULLIF(n_t, 0) + 1.0 / NULLIF(n_c, 0))), 0) AS statistic
FROM r
UNION ALL
SELECT 'mean_hits_7d', 'treatment', m_c, m_t, m_t / NULLIF(m_c, 0) - 1,
       (m_t - m_c) / NULLIF(sqrt(v_t / n_t + v_c / n_c), 0)
FROM k
