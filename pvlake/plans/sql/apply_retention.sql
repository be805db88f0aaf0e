-- Retention actions per serving chunk as of 2026-07-16 (readings 7 days, daily 365 days,
-- monthly 5 years, yearly 20 years; a chunk expires when its end is at or before the cutoff).
WITH r AS (
  SELECT 'served_readings' AS table_name, CAST(NULL AS INTEGER) AS granularity,
         CAST(floor(epoch(time) / 86400) AS BIGINT) * 86400 AS s, CAST(floor(epoch(time) / 86400) AS BIGINT) * 86400 + 86400 AS e
  FROM served_readings),
t AS (
  SELECT 'served_totals' AS table_name, granularity,
         CASE granularity
           WHEN 2 THEN CAST(floor(floor(epoch(time) / 86400) / 30) AS BIGINT) * 30 * 86400
           WHEN 3 THEN CAST(epoch(make_date(year(time AT TIME ZONE 'UTC'), 1, 1)) AS BIGINT)
           WHEN 4 THEN CAST(epoch(make_date(year(time AT TIME ZONE 'UTC') - year(time AT TIME ZONE 'UTC') % 10, 1, 1)) AS BIGINT)
         END AS s,
         CASE granularity
           WHEN 2 THEN CAST(floor(floor(epoch(time) / 86400) / 30) AS BIGINT) * 30 * 86400 + 30 * 86400
           WHEN 3 THEN CAST(epoch(make_date(year(time AT TIME ZONE 'UTC') + 1, 1, 1)) AS BIGINT)
           WHEN 4 THEN CAST(epoch(make_date(year(time AT TIME ZONE 'UTC') - year(time AT TIME ZONE 'UTC') % 10 + 10, 1, 1)) AS BIGINT)
         END AS e
  FROM served_totals WHERE granularity IN (2, 3, 4))
, c AS (SELECT table_name, granularity, s, e, count(*) AS row_count
      FROM (SELECT * FROM r UNION ALL SELECT * FROM t) GROUP BY 1, 2, 3, 4)

SELECT table_name, granularity, make_timestamp(s * 1000000) AS chunk_start, make_timestamp(e * 1000000) AS chunk_end,
       row_count, CASE WHEN e <= CASE WHEN granularity IS NULL THEN 1783555200 WHEN granularity = 2 THEN 1752624000 WHEN granularity = 3 THEN 1626393600 ELSE 1153008000 END THEN 'drop' ELSE 'keep' END AS action
FROM c
