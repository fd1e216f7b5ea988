-- Each sale's last touch by a correlated lookup; refunds take the channel of their sale.
WITH touch AS (
  SELECT user_id, event_time,
         CASE WHEN contains(referrer, 'lnkd') THEN 'Lnkd' WHEN contains(referrer, 't.co') OR contains(referrer, 'chirp') THEN 'Chirp'
              WHEN contains(referrer, 'seekwise') THEN 'Seekwise'
              WHEN contains(referrer, 'quillstack') OR contains(referrer, 'orbitcourse') OR contains(referrer, 'tinmarket') THEN 'On Site'
              ELSE referrer END AS channel
  FROM web_events WHERE user_id IS NOT NULL AND referrer IS NOT NULL),
sale AS (
  SELECT s.sale_id, coalesce(arg_min(t.channel, (-epoch_us(t.event_time), t.channel)), 'Direct') AS channel
  FROM shop_ledger s LEFT JOIN touch t ON t.user_id = s.user_id AND t.channel <> 'On Site' AND t.event_time <= s.sale_time
       AND t.event_time >= s.sale_time - INTERVAL 720 HOUR
  WHERE s.refund_of IS NULL GROUP BY s.sale_id)
SELECT coalesce(sale.channel, 'Direct') AS channel, count(*) FILTER (l.refund_of IS NULL) AS sales,
       CAST(sum(l.amount_cents) AS BIGINT) AS revenue_cents,
       CAST(sum(l.amount_cents - coalesce(l.cost_cents, 0)) AS BIGINT) AS profit_cents
FROM shop_ledger l LEFT JOIN sale ON sale.sale_id = coalesce(l.refund_of, l.sale_id) GROUP BY 1
