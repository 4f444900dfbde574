-- uses: critical_stations, hourly_trend, critical_duration, bike_type_ratio, global_summary
SELECT view_name, row_count, round(coalesce(total, 0), 1) AS control_total
FROM (SELECT 'v_station_occupancy' AS view_name, count(*) AS row_count, sum(occupancy_pct) AS total
      FROM station_occupancy
      UNION ALL SELECT 'v_critical_stations', count(*), sum(occupancy_pct) FROM critical_stations
      UNION ALL SELECT 'v_hourly_trend', count(*), sum(avg_occupancy_pct) FROM hourly_trend
      UNION ALL SELECT 'v_critical_duration', count(*), sum(snapshots_quasi_vide + snapshots_quasi_pleine)
                FROM critical_duration
      UNION ALL SELECT 'v_bike_type_ratio', count(*), sum(ebike_pct) FROM bike_type_ratio
      UNION ALL SELECT 'v_global_summary', count(*), sum(avg_occupancy_pct) FROM global_summary)
