-- Device-days whose specific yield is a robust outlier among the site's devices.
WITH y AS (
  SELECT upper(trim(f.site_code)) AS site,
         DATE '1970-01-01' + CAST(floor(t.collection_time / 86400) AS INTEGER) AS day,
         t.device_sn, t.total_active_production / (f.rated_power / 1000) AS yld
  FROM lake_totals t JOIN fleet f ON t.device_sn = f.device_sn
  WHERE t.granularity = 2 AND t.collection_time IS NOT NULL AND t.total_active_production IS NOT NULL
    AND f.rated_power > 0),
m AS (SELECT site, day, quantile_cont(yld, 0.5) AS med FROM y GROUP BY 1, 2 HAVING count(*) >= 3),
d AS (SELECT y.*, m.med, abs(y.yld - m.med) AS dev FROM y JOIN m USING (site, day)),
mad AS (SELECT site, day, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY 1, 2)
SELECT d.site, d.day, d.device_sn, d.yld AS yield_kwh_per_kw, d.med AS site_median,
       0.6745 * (d.yld - d.med) / mad.mad AS z_score
FROM d JOIN mad USING (site, day)
WHERE mad.mad > 0 AND abs(0.6745 * (d.yld - d.med) / mad.mad) > 3.5
