-- Share of readings at the inverter's rated limit.
SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day,
       count(*) AS readings,
       count(CASE WHEN total_active_ac_output_power >= 0.98 * rated_power THEN 1 END) AS clipped,
       count(CASE WHEN total_active_ac_output_power >= 0.98 * rated_power THEN 1 END) / count(*) AS clipped_share
FROM lake_readings
WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND total_active_ac_output_power IS NOT NULL
  AND rated_power > 0
GROUP BY 1, 2
