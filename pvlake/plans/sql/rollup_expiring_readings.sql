-- Readings older than the serving table keeps them, summarised per device and UTC hour.
SELECT device_sn, date_trunc('hour', time) AS hour_start, count(*) AS readings,
       avg(total_active_ac_output_power) AS avg_power_w, max(total_active_ac_output_power) AS max_power_w,
       last(total_active_production ORDER BY time, collection_time) FILTER (total_active_production IS NOT NULL) AS production_counter_kwh
FROM served_readings
WHERE date_trunc('day', time) + INTERVAL 1 DAY <= TIMESTAMPTZ '2026-07-09 00:00:00+00'
GROUP BY ALL
