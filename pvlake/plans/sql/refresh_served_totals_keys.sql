-- Keys of the serving totals after a refresh from the lake: what serving holds, and what the lake has in kept chunks.
WITH lake AS (
  SELECT device_sn, granularity, collection_time, CAST(floor(collection_time / 86400) AS INTEGER) AS d,
         year(DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER)) AS y
  FROM lake_totals WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL)
SELECT device_sn, granularity, collection_time FROM served_totals
UNION
SELECT device_sn, granularity, collection_time FROM lake
WHERE (granularity = 2 AND DATE '1970-01-01' + (d // 30 + 1) * 30 > DATE '2025-07-16')
   OR (granularity = 3 AND make_date(y + 1, 1, 1) > DATE '2021-07-16')
   OR (granularity = 4 AND make_date(y - y % 10 + 10, 1, 1) > DATE '2006-07-16')
