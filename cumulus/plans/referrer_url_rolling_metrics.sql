-- Rolling and cumulative sums per (channel, URL) series with window frames.
WITH j AS (SELECT e.* FROM web_events e JOIN (SELECT DISTINCT * FROM devices) d ON e.device_id = d.device_id),
c AS (SELECT CASE WHEN contains(referrer, 'lnkd') THEN 'Lnkd'
            WHEN contains(referrer, 't.co') THEN 'Chirp'
            WHEN contains(referrer, 'chirp') THEN 'Chirp'
            WHEN contains(referrer, 'seekwise') THEN 'Seekwise'
            WHEN contains(referrer, 'quillstack') OR contains(referrer, 'orbitcourse') THEN 'On Site'
            ELSE referrer END AS referrer, url, CAST(event_time AS DATE) AS event_date, count(*) AS count
      FROM j GROUP BY 1, 2, 3),
w AS (SELECT *,
             CAST(sum(count) OVER (PARTITION BY referrer, url, date_trunc('month', event_date)) AS BIGINT)
               AS monthly_cumulative_sum,
             CAST(sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS UNBOUNDED PRECEDING) AS BIGINT)
               AS rolling_cumulative_sum,
             CAST(sum(count) OVER (PARTITION BY referrer, url) AS BIGINT) AS total_cumulative_sum,
             CAST(sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS weekly_rolling_count,
             CAST(sum(count) OVER (PARTITION BY referrer, url ORDER BY event_date
                                   ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING) AS BIGINT) AS previous_weekly_rolling_count
      FROM c WHERE referrer IS NOT NULL)
SELECT referrer, url, event_date, count, monthly_cumulative_sum, rolling_cumulative_sum, total_cumulative_sum,
       weekly_rolling_count, previous_weekly_rolling_count,
       CAST(count AS DOUBLE) / monthly_cumulative_sum AS pct_of_month,
       CAST(count AS DOUBLE) / total_cumulative_sum AS pct_of_total
FROM w WHERE total_cumulative_sum > 500
