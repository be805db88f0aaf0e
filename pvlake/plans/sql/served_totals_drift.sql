-- Period totals that the lake and its serving copy do not hold alike.
WITH l AS (SELECT * FROM lake_totals WHERE device_sn IS NOT NULL AND granularity IS NOT NULL AND collection_time IS NOT NULL),
s AS (SELECT * FROM served_totals WHERE device_sn IS NOT NULL AND granularity IS NOT NULL AND collection_time IS NOT NULL)
SELECT coalesce(l.device_sn, s.device_sn) AS device_sn, coalesce(l.granularity, s.granularity) AS granularity,
       coalesce(l.collection_time, s.collection_time) AS collection_time,
       CASE WHEN s.device_sn IS NULL THEN 'missing_in_serving' WHEN l.device_sn IS NULL THEN 'missing_in_lake'
            WHEN s.total_active_production < l.total_active_production THEN 'frozen' ELSE 'differs' END AS status,
       l.total_active_production AS lake_kwh, s.total_active_production AS served_kwh
FROM l FULL JOIN s ON l.device_sn = s.device_sn AND l.granularity = s.granularity AND l.collection_time = s.collection_time
WHERE l.device_sn IS NULL OR s.device_sn IS NULL
   OR (l.device_type, l.device_state, l.source, l.total_active_production, l.total_grid_feed_in, l.total_consumption, l.total_energy_purchased)
      IS DISTINCT FROM
      (s.device_type, s.device_state, s.source, s.total_active_production, s.total_grid_feed_in, s.total_consumption, s.total_energy_purchased)
