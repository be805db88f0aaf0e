-- Readings whose grid frequency strays more than 0.2 Hz from nominal.
SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day,
       count(*) AS readings,
       count(CASE WHEN abs(ac_output_frequency_r - CASE WHEN ac_output_frequency_r < 55 THEN 50 ELSE 60 END) > 0.2
                  THEN 1 END) AS excursions,
       min(ac_output_frequency_r) AS min_hz, max(ac_output_frequency_r) AS max_hz
FROM lake_readings
WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND ac_output_frequency_r > 0
GROUP BY 1, 2
