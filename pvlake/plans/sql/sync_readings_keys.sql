-- Keys of lake readings newer than the serving mark and absent from serving.
SELECT DISTINCT device_sn, collection_time
FROM lake_readings l
WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL
  AND collection_time > (SELECT coalesce(max(collection_time), 0) FROM served_readings)
  AND NOT EXISTS (SELECT 1 FROM served_readings s WHERE s.device_sn = l.device_sn
                  AND s.collection_time = l.collection_time)
