-- Monthly totals against the sum of the month's daily totals.
WITH base AS (
  SELECT device_sn, granularity, total_active_production AS kwh,
         DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS d
  FROM lake_totals
  WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND total_active_production IS NOT NULL),
m AS (SELECT device_sn, d AS month, kwh AS monthly_kwh FROM base WHERE granularity = 3),
dd AS (SELECT device_sn, date_trunc('month', d) AS month, sum(kwh) AS daily_sum_kwh, count(*) AS days
       FROM base WHERE granularity = 2 GROUP BY 1, 2)
SELECT m.device_sn, m.month, monthly_kwh, daily_sum_kwh, days, monthly_kwh - daily_sum_kwh AS diff_kwh
FROM m JOIN dd ON m.device_sn = dd.device_sn AND m.month = CAST(dd.month AS DATE)
