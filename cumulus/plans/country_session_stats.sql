-- Sessions and events per session per visitor country.
WITH p AS (SELECT topic_partition, msg_offset, kafka_ts, payload,
              CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj
       FROM raw_hits),
f AS (SELECT *,
             CASE WHEN is_obj THEN json_extract_string(payload, '$.url') END AS url,
             CASE WHEN is_obj THEN json_extract_string(payload, '$.host') END AS host,
             CASE WHEN is_obj THEN json_extract_string(payload, '$.ip') END AS ip,
             CASE WHEN is_obj THEN json_extract_string(payload, '$.referrer') END AS referrer,
             CASE WHEN is_obj THEN json_extract_string(payload, '$.event_time') END AS et
      FROM p),
v AS (SELECT *,
             CASE WHEN regexp_full_match(et, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                  THEN try_strptime(et, '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts
      FROM f),
checked AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN ['malformed_json']
              ELSE list_sort(list_filter([
                CASE WHEN et IS NULL OR et = '' THEN 'missing_event_time' END,
                CASE WHEN NOT (et IS NULL OR et = '') AND ts IS NULL THEN 'bad_event_time' END,
                CASE WHEN host IS NULL OR host = '' THEN 'missing_host' END,
                CASE WHEN url IS NULL OR url = '' THEN 'missing_url' END,
                CASE WHEN ip IS NULL OR ip = '' THEN 'missing_ip' END], lambda x: x IS NOT NULL)) END AS reasons
  FROM v),
valid AS (SELECT * FROM checked WHERE len(reasons) = 0), ipn AS (SELECT DISTINCT ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
               AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
          THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
               + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_number FROM valid),
geo AS (SELECT ip, ip_number, country, state, city FROM (
          SELECT ipn.ip, ipn.ip_number, r.country, r.state, r.city,
                 row_number() OVER (PARTITION BY ipn.ip ORDER BY r.ip_from DESC) AS rn
          FROM ipn JOIN ip_ranges r ON ipn.ip_number BETWEEN r.ip_from AND r.ip_to) WHERE rn = 1),
located AS (SELECT ipn.ip, ipn.ip_number, geo.country, geo.state, geo.city,
                   CASE WHEN geo.ip IS NULL THEN '{}'
                        ELSE CAST(json_object('country', COALESCE(geo.country, ''), 'state', COALESCE(geo.state, ''),
                                              'city', COALESCE(geo.city, '')) AS VARCHAR) END AS geodata
            FROM ipn LEFT JOIN geo USING (ip)), ordered AS (SELECT ip, host, ts, lag(ts) OVER (PARTITION BY ip, host ORDER BY ts) AS prev FROM valid),
marked AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                        OVER (PARTITION BY ip, host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM ordered),
sessions AS (SELECT ip, host, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end,
                    count(*) AS num_events FROM marked GROUP BY ip, host, sid)
SELECT COALESCE(located.country, '') AS country, count(*) AS sessions, sum(num_events)::BIGINT AS events,
       sum(num_events)::DOUBLE / count(*) AS avg_events_per_session
FROM sessions JOIN located USING (ip) GROUP BY 1
