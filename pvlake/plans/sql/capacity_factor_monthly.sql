-- Monthly production against rated power over the whole UTC month.
SELECT t.device_sn, DATE '1970-01-01' + CAST(floor(t.collection_time / 86400) AS INTEGER) AS month,
       t.total_active_production AS production_kwh,
       t.total_active_production / (f.rated_power / 1000 *
         24 * day(last_day(DATE '1970-01-01' + CAST(floor(t.collection_time / 86400) AS INTEGER)))) AS capacity_factor
FROM lake_totals t JOIN fleet f ON t.device_sn = f.device_sn
WHERE t.granularity = 3 AND t.device_sn IS NOT NULL AND t.collection_time IS NOT NULL
  AND t.total_active_production IS NOT NULL AND f.rated_power > 0
