-- Profit of each exposed user's sales in the 28 days after the exposure, refunds taken off, per variant.
WITH exposure AS (SELECT user_id, min(event_time) AS t0 FROM web_events WHERE user_id IS NOT NULL AND url = '/pricing' GROUP BY user_id),
unit AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('pricing_page_test:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 5000
                        THEN 'control' ELSE 'treatment' END AS variant FROM exposure),
sale AS (SELECT u.user_id, s.sale_id, s.amount_cents - coalesce(s.cost_cents, 0) AS profit FROM unit u JOIN shop_ledger s
           ON s.user_id = u.user_id AND s.refund_of IS NULL AND s.sale_time > u.t0 AND s.sale_time <= u.t0 + INTERVAL 672 HOUR),
back AS (SELECT refund_of AS sale_id, sum(amount_cents - coalesce(cost_cents, 0)) AS profit FROM shop_ledger WHERE refund_of IS NOT NULL GROUP BY 1),
per_user AS (SELECT u.user_id, u.variant, count(s.sale_id) AS sales, coalesce(sum(s.profit), 0) + coalesce(sum(b.profit), 0) AS profit
             FROM unit u LEFT JOIN sale s USING (user_id) LEFT JOIN back b USING (sale_id) GROUP BY 1, 2),
v AS (SELECT variant, count(*) AS n, count(*) FILTER (sales > 0) AS buyers, avg(profit) AS m, var_samp(profit) AS s FROM per_user GROUP BY 1)
SELECT variant, n AS exposed_users, buyers, m AS mean_profit_cents, s AS var_profit_cents,
       CASE WHEN variant = 'treatment' THEN (SELECT (v.m - c.m) / nullif(sqrt(v.s / v.n + c.s / c.n), 0) FROM v c WHERE c.variant = 'control') END AS t_statistic
FROM v
