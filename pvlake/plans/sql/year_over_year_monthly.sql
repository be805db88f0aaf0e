-- Monthly production against the same month a year earlier.
WITH m AS (
  SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS month,
         total_active_production AS kwh
  FROM lake_totals
  WHERE granularity = 3 AND device_sn IS NOT NULL AND collection_time IS NOT NULL
    AND total_active_production IS NOT NULL)
SELECT a.device_sn, a.month, a.kwh AS production_kwh, b.kwh AS previous_kwh,
       CASE WHEN b.kwh <> 0 THEN (a.kwh - b.kwh) / b.kwh END AS change_ratio
FROM m a JOIN m b ON a.device_sn = b.device_sn AND CAST(b.month + INTERVAL 12 MONTH AS DATE) = a.month
