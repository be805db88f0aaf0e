-- The five newest daily totals, ties by serial.
SELECT device_sn, device_type, granularity,
       strftime(DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER), '%Y-%m-%d') || ' ' ||
       lpad(CAST(CAST(floor((collection_time % 86400) / 3600) AS INTEGER) AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(CAST(floor((collection_time % 3600) / 60) AS INTEGER) AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(CAST(collection_time % 60 AS INTEGER) AS VARCHAR), 2, '0') AS readable_time,
       collection_time, total_active_production, total_grid_feed_in, total_consumption, total_energy_purchased
FROM lake_totals
WHERE granularity = 2 AND collection_time IS NOT NULL
ORDER BY collection_time DESC, device_sn ASC NULLS LAST
LIMIT 5
