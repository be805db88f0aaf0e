-- Last lake and serving report per registered device, and its status as of 2026-08-01.
WITH l AS (SELECT device_sn, max(collection_time) AS t FROM lake_readings
           WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL GROUP BY 1),
     s AS (SELECT device_sn, max(collection_time) AS t FROM served_readings GROUP BY 1)
SELECT f.device_sn, l.t AS last_lake_time, s.t AS last_served_time,
       CAST(1785542400 - l.t AS BIGINT) AS lag_seconds,
       CASE WHEN f.retired_on <= DATE '2026-08-01' THEN 'retired'
            WHEN l.t IS NULL THEN 'silent'
            WHEN 1785542400 - l.t > 86400 THEN 'stale' ELSE 'fresh' END AS status
FROM fleet f LEFT JOIN l ON f.device_sn = l.device_sn LEFT JOIN s ON f.device_sn = s.device_sn
