-- Hits per referrer with its channel from ordered, case-sensitive substring rules.
SELECT referrer,
       CASE WHEN contains(referrer, 'lnkd') THEN 'Lnkd'
            WHEN contains(referrer, 't.co') THEN 'Chirp'
            WHEN contains(referrer, 'chirp') THEN 'Chirp'
            WHEN contains(referrer, 'seekwise') THEN 'Seekwise'
            WHEN contains(referrer, 'quillstack') OR contains(referrer, 'orbitcourse') THEN 'On Site'
            ELSE referrer END AS channel,
       count(*) AS hits
FROM web_events GROUP BY referrer
