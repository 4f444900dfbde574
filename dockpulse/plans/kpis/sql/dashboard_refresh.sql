-- uses: critical_stations, hourly_trend, critical_duration, bike_type_ratio
SELECT station_id, o.name, o.commune, o.occupancy_pct, alert_type, ebike_pct,
       snapshots_quasi_vide, snapshots_quasi_pleine, total_snapshots,
       avg_occupancy_pct AS usual_occupancy_pct, o.lat IS NOT NULL AND o.lon IS NOT NULL AS on_map
FROM station_occupancy o
JOIN bike_type_ratio USING (station_id)
JOIN critical_duration USING (station_id)
JOIN hourly_trend USING (station_id)
LEFT JOIN critical_stations USING (station_id)
WHERE day_of_week = dayofweek(o.snapshot_ts) AND hour_of_day = hour(o.snapshot_ts)
