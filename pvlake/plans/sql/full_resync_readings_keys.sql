-- Keys of lake readings serving lacks, except in day chunks ending at or before 2026-07-09.
SELECT DISTINCT device_sn, collection_time
FROM lake_readings l
WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL
  AND (floor(collection_time / 86400) + 1) * 86400 > 1783555200
  AND NOT EXISTS (SELECT 1 FROM served_readings s WHERE s.device_sn = l.device_sn
                  AND s.collection_time = l.collection_time)
