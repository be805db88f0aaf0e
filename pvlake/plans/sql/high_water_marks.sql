-- Sync marks of served_readings and of each served_totals granularity.
SELECT 'served_readings' AS table_name, CAST(NULL AS INTEGER) AS granularity,
       CAST(coalesce(max(collection_time), 0) AS BIGINT) AS mark
FROM served_readings
UNION ALL
SELECT 'served_totals', g, CAST(coalesce((SELECT max(collection_time) FROM served_totals WHERE granularity = g), 0) AS BIGINT)
FROM (VALUES (2), (3), (4)) t(g)
