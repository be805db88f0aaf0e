-- Consecutive distinct realtime reading times more than an hour apart.
WITH t AS (SELECT DISTINCT device_sn, collection_time FROM lake_readings
           WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND source = 'realtime'),
p AS (SELECT device_sn, lag(collection_time) OVER (PARTITION BY device_sn ORDER BY collection_time) AS gap_start,
             collection_time AS gap_end FROM t)
SELECT device_sn, gap_start, gap_end, gap_end - gap_start AS gap_seconds FROM p
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 3600
