-- Lake keys with a null part or held by more than one row.
SELECT device_sn, collection_time,
       CASE WHEN device_sn IS NULL OR collection_time IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
       count(*) AS row_count
FROM lake_readings
GROUP BY device_sn, collection_time
HAVING device_sn IS NULL OR collection_time IS NULL OR count(*) > 1
