-- Keys of lake totals newer than their granularity's serving mark and absent from serving.
SELECT DISTINCT device_sn, granularity, collection_time
FROM lake_totals l
WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND granularity IN (2, 3, 4)
  AND collection_time > (SELECT coalesce(max(collection_time), 0) FROM served_totals s
                         WHERE s.granularity = l.granularity)
  AND NOT EXISTS (SELECT 1 FROM served_totals s WHERE s.device_sn = l.device_sn
                  AND s.granularity = l.granularity AND s.collection_time = l.collection_time)
