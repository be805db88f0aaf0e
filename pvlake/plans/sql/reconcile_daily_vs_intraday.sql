-- Daily totals against the rise of the lifetime counter that UTC day.
WITH daily AS (
  SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day,
         total_active_production AS daily_kwh
  FROM lake_totals
  WHERE granularity = 2 AND device_sn IS NOT NULL AND collection_time IS NOT NULL
    AND total_active_production IS NOT NULL),
rises AS (
  SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day,
         max(total_active_production) - min(total_active_production) AS counter_delta_kwh, count(*) AS readings
  FROM lake_readings
  WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND total_active_production IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT d.device_sn, d.day, daily_kwh, counter_delta_kwh, readings, daily_kwh - counter_delta_kwh AS diff_kwh
FROM daily d JOIN rises r ON d.device_sn = r.device_sn AND d.day = r.day
