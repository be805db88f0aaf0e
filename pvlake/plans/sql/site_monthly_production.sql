-- Monthly production and rated capacity per site.
WITH per_device AS (
  SELECT upper(trim(f.site_code)) AS site,
         DATE '1970-01-01' + CAST(floor(t.collection_time / 86400) AS INTEGER) AS month,
         t.device_sn, f.rated_power,
         sum(t.total_active_production) AS p, count(t.total_active_production) AS n
  FROM lake_totals t JOIN fleet f ON t.device_sn = f.device_sn
  WHERE t.granularity = 3 AND t.collection_time IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT site, month, count(CASE WHEN n > 0 THEN 1 END) AS devices,
       sum(CASE WHEN n > 0 THEN p END) AS production_kwh,
       sum(CASE WHEN n > 0 THEN rated_power / 1000 END) AS rated_kw
FROM per_device GROUP BY site, month
