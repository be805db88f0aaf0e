-- Per device, day and active string: readings considered and those where the string was weak.
WITH r AS (
  SELECT l.device_sn, DATE '1970-01-01' + CAST(floor(l.collection_time / 86400) AS INTEGER) AS day,
         f.pv_strings AS k,
         [l.dc_power_pv1, l.dc_power_pv2, l.dc_power_pv3, l.dc_power_pv4,
          l.dc_power_pv5, l.dc_power_pv6, l.dc_power_pv7, l.dc_power_pv8][1:f.pv_strings] AS p
  FROM lake_readings l JOIN fleet f ON l.device_sn = f.device_sn
  WHERE l.device_sn IS NOT NULL AND l.collection_time IS NOT NULL AND f.pv_strings >= 1),
c AS (SELECT *, list_sum(p) / k AS m FROM r WHERE list_count(p) = len(p)),
s AS (SELECT device_sn, day, m, unnest(p) AS v, unnest(range(1, len(p) + 1)) AS string_no FROM c WHERE m >= 100)
SELECT device_sn, day, CAST(string_no AS INTEGER) AS string_no, count(*) AS considered,
       count(CASE WHEN v < 0.5 * m THEN 1 END) AS weak,
       count(CASE WHEN v < 0.5 * m THEN 1 END) / count(*) AS weak_share
FROM s GROUP BY 1, 2, 3
