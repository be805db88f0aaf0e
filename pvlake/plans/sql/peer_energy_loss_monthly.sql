-- Energy lost per device and month against the median yield of the site's other devices each day.
WITH y AS (
  SELECT row_number() OVER () AS id, upper(trim(f.site_code)) AS site, t.device_sn, f.rated_power / 1000 AS kw,
         DATE '1970-01-01' + CAST(floor(t.collection_time / 86400) AS INTEGER) AS day, t.total_active_production AS kwh
  FROM lake_totals t JOIN fleet f ON t.device_sn = f.device_sn
  WHERE t.granularity = 2 AND t.collection_time IS NOT NULL AND t.total_active_production IS NOT NULL AND f.rated_power > 0),
e AS (
  SELECT a.id, a.site, a.device_sn, a.day, a.kwh, median(b.kwh / b.kw) * a.kw AS expected
  FROM y a JOIN y b ON a.site = b.site AND a.day = b.day AND a.id <> b.id
  GROUP BY a.id, a.site, a.device_sn, a.day, a.kwh, a.kw HAVING count(*) >= 2)
SELECT device_sn, CAST(date_trunc('month', day) AS DATE) AS month, site, count(*) AS days, sum(kwh) AS production_kwh,
       sum(expected) AS expected_kwh, sum(greatest(expected - kwh, 0)) AS lost_kwh
FROM e GROUP BY ALL
