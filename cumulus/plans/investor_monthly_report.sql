-- Money and users per calendar month.
WITH spans AS (SELECT min(t) AS a, max(t) AS b FROM (SELECT event_time AS t FROM web_events UNION ALL SELECT sale_time FROM shop_ledger)),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
money AS (SELECT CAST(date_trunc('month', sale_time) AS DATE) AS month, sum(amount_cents) AS revenue,
                 sum(amount_cents) - sum(coalesce(cost_cents, 0)) AS profit FROM shop_ledger GROUP BY 1),
act AS (SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month, count(DISTINCT CAST(event_time AS DATE)) AS days
        FROM web_events WHERE user_id IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT a.*, (SELECT count(*) FROM act e WHERE e.user_id = a.user_id AND e.month < a.month) AS earlier,
                  (SELECT count(*) FROM act e WHERE e.user_id = a.user_id AND e.month = a.month - INTERVAL 1 MONTH) AS last_month,
                  (SELECT count(*) FROM act e WHERE e.user_id = a.user_id AND e.month = a.month + INTERVAL 1 MONTH) AS next_month FROM act a)
SELECT m.month, CAST(coalesce(max(y.revenue), 0) AS BIGINT) AS revenue_cents, CAST(coalesce(max(y.profit), 0) AS BIGINT) AS profit_cents,
       count(k.user_id) AS active_users, count(*) FILTER (k.earlier = 0) AS new_users,
       count(*) FILTER (k.earlier > 0 AND k.last_month = 0) AS resurrected_users,
       (SELECT count(*) FROM marked p WHERE p.month = m.month - INTERVAL 1 MONTH AND p.next_month = 0) AS churned_users,
       avg(k.days) AS active_days_per_user
FROM months m LEFT JOIN money y USING (month) LEFT JOIN marked k USING (month) GROUP BY m.month
