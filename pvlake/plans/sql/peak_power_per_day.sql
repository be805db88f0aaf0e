-- Peak AC output per device and UTC day, and its first time.
WITH r AS (
  SELECT device_sn, collection_time, total_active_ac_output_power AS p,
         DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day
  FROM lake_readings
  WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND total_active_ac_output_power IS NOT NULL),
g AS (SELECT device_sn, day, max(p) AS peak_w, count(*) AS readings FROM r GROUP BY 1, 2)
SELECT g.device_sn, g.day, g.peak_w,
       (SELECT min(collection_time) FROM r WHERE r.device_sn = g.device_sn AND r.day = g.day AND r.p = g.peak_w)
         AS peak_time,
       g.readings
FROM g
