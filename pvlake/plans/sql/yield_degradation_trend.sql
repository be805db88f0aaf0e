-- Least-squares yearly change of specific yield per device, before 2026.
WITH y AS (
  SELECT t.device_sn, t.total_active_production / (f.rated_power / 1000) AS yld,
         CAST(year(DATE '1970-01-01' + CAST(floor(t.collection_time / 86400) AS INTEGER)) AS DOUBLE) AS yr
  FROM lake_totals t JOIN fleet f ON t.device_sn = f.device_sn
  WHERE t.granularity = 4 AND t.total_active_production IS NOT NULL AND t.collection_time IS NOT NULL
    AND f.rated_power > 0)
SELECT device_sn, count(*) AS years, avg(yld) AS mean_yield, regr_slope(yld, yr) AS slope_per_year
FROM y WHERE yr < 2026 GROUP BY device_sn HAVING count(*) >= 3
