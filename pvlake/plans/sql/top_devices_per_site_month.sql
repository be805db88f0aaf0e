-- The three highest-producing devices of each site and month.
WITH r AS (
  SELECT upper(trim(f.site_code)) AS site,
         DATE '1970-01-01' + CAST(floor(t.collection_time / 86400) AS INTEGER) AS month,
         t.device_sn, t.total_active_production AS production_kwh
  FROM lake_totals t JOIN fleet f ON t.device_sn = f.device_sn
  WHERE t.granularity = 3 AND t.collection_time IS NOT NULL AND t.total_active_production IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY site, month ORDER BY production_kwh DESC, device_sn ASC) AS INTEGER)
         AS rank FROM r)
SELECT site, month, rank, device_sn, production_kwh FROM ranked WHERE rank <= 3
