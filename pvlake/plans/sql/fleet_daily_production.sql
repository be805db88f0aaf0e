-- Fleet-wide daily energy sums from daily totals.
SELECT DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS day,
       count(DISTINCT CASE WHEN total_active_production IS NOT NULL THEN device_sn END) AS devices,
       sum(total_active_production) AS production_kwh, sum(total_grid_feed_in) AS feed_in_kwh,
       sum(total_consumption) AS consumption_kwh, sum(total_energy_purchased) AS purchased_kwh
FROM lake_totals
WHERE granularity = 2 AND device_sn IS NOT NULL AND collection_time IS NOT NULL
GROUP BY 1
