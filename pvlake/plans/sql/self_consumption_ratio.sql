-- Monthly share of production consumed on site.
SELECT device_sn, DATE '1970-01-01' + CAST(floor(collection_time / 86400) AS INTEGER) AS month,
       total_active_production AS production_kwh, total_grid_feed_in AS feed_in_kwh,
       CASE WHEN total_active_production IS NOT NULL AND total_grid_feed_in IS NOT NULL
                 AND total_active_production <> 0
            THEN (total_active_production - total_grid_feed_in) / total_active_production END
         AS self_consumption_ratio
FROM lake_totals
WHERE granularity = 3 AND device_sn IS NOT NULL AND collection_time IS NOT NULL
