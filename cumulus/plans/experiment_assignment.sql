-- md5-based bucket per user and its variant.
WITH assign AS (
  SELECT user_id, bucket,
         CASE WHEN bucket < 5000 THEN 'control' ELSE 'treatment' END AS variant,
         CASE WHEN bucket < 5000 THEN 'blue' ELSE 'green' END AS button_color
  FROM (SELECT user_id,
               CAST(CAST('0x' || substr(md5('pricing_page_test:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT)
                    % 10000 AS INTEGER) AS bucket
        FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)))
SELECT user_id, 'pricing_page_test' AS experiment, bucket, variant, button_color FROM assign
