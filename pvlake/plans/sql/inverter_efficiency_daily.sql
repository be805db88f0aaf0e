-- Daily AC output over DC input per inverter.
WITH r AS (
  SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day,
         total_active_ac_output_power AS ac,
         dc_power_pv1 + dc_power_pv2 + dc_power_pv3 + dc_power_pv4 + dc_power_pv5 + dc_power_pv6
           + dc_power_pv7 + dc_power_pv8 AS dc
  FROM lake_readings
  WHERE device_sn IS NOT NULL AND collection_time IS NOT NULL AND total_active_ac_output_power IS NOT NULL)
SELECT device_sn, day, count(*) AS readings, sum(ac) AS ac_w_sum, sum(dc) AS dc_w_sum, sum(ac) / sum(dc) AS efficiency
FROM r WHERE dc IS NOT NULL AND dc > 0 GROUP BY 1, 2
