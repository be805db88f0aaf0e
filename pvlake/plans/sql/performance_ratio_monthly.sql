WITH weather AS (SELECT * FROM site_weather QUALIFY row_number() OVER (PARTITION BY site_code, hour_start ORDER BY issued_at DESC) = 1),
hours AS (
  SELECT p.device_sn, w.hour_start::DATE AS day, w.hour_start, p.string_no, p.peak_power,
         CASE WHEN sun_elevation IS NULL OR beam_irradiance IS NULL THEN NULL WHEN sun_elevation > 0 THEN beam_irradiance ELSE 0 END
         * greatest(0, sin(radians(sun_elevation)) * cos(radians(tilt)) + cos(radians(sun_elevation)) * sin(radians(tilt)) * cos(radians(sun_azimuth - azimuth)))
         + diffuse_irradiance * (1 + cos(radians(tilt))) / 2 AS light, tilt, azimuth, beam_irradiance, sun_azimuth
  FROM panel_arrays p JOIN fleet f USING (device_sn) JOIN weather w ON w.site_code = upper(trim(f.site_code))),
days AS (
  SELECT device_sn, day, sum(light * peak_power / 1e6) AS expected FROM hours GROUP BY ALL
  HAVING count(DISTINCT hour_start) = 24
     AND bool_and(light IS NOT NULL AND tilt IS NOT NULL AND azimuth IS NOT NULL AND beam_irradiance IS NOT NULL AND sun_azimuth IS NOT NULL AND peak_power IS NOT NULL))
SELECT device_sn, date_trunc('month', day)::DATE AS month, count(*) AS days, sum(total_active_production) AS production_kwh,
       sum(expected) AS expected_kwh, sum(total_active_production) / nullif(sum(expected), 0) AS performance_ratio
FROM days JOIN (SELECT device_sn, to_timestamp(collection_time)::DATE AS day, total_active_production FROM lake_totals
                WHERE granularity = 2 AND total_active_production IS NOT NULL) USING (device_sn, day)
GROUP BY ALL
