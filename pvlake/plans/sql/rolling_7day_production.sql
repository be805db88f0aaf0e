-- Trailing seven-day production per device and day.
WITH daily AS (
  SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day,
         sum(total_active_production) AS production_kwh
  FROM lake_totals
  WHERE granularity = 2 AND device_sn IS NOT NULL AND collection_time IS NOT NULL
    AND total_active_production IS NOT NULL
  GROUP BY 1, 2)
SELECT a.device_sn, a.day, a.production_kwh, sum(b.production_kwh) AS rolling_7d_kwh, count(*) AS days_present
FROM daily a JOIN daily b ON a.device_sn = b.device_sn AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.device_sn, a.day, a.production_kwh
