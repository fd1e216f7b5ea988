-- States of every exposed user on every date, counted per variant.
WITH exposure AS (SELECT user_id, min(event_time) AS t0 FROM web_events WHERE user_id IS NOT NULL AND url = '/pricing' GROUP BY user_id),
unit AS (SELECT *, CASE WHEN CAST('0x' || substr(md5('pricing_page_test:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 5000
                        THEN 'control' ELSE 'treatment' END AS variant FROM exposure),
j AS (SELECT user_id, variant, CAST(t0 AS DATE) AS joined FROM unit),
act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events WHERE user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(joined) FROM j), (SELECT max(CAST(event_time AS DATE)) FROM web_events), INTERVAL 1 DAY)) AS DATE) AS date),
x AS (SELECT j.variant, d.date, j.joined, t.d IS NOT NULL AS today, y.d IS NOT NULL AS yesterday
      FROM days d CROSS JOIN j LEFT JOIN act t ON t.user_id = j.user_id AND t.d = d.date
      LEFT JOIN act y ON y.user_id = j.user_id AND y.d = d.date - INTERVAL 1 DAY)
SELECT variant, date, count(*) FILTER (joined = date) AS new_users, count(*) FILTER (joined < date AND today AND yesterday) AS retained_users,
       count(*) FILTER (joined < date AND today AND NOT yesterday) AS resurrected_users,
       count(*) FILTER (joined < date AND NOT today AND yesterday) AS churned_users, count(*) FILTER (joined <= date) AS exposed_users
FROM x GROUP BY 1, 2
