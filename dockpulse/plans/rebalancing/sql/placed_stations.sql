-- uses: critical_stations
SELECT station_id, lat, lon, occupancy_pct, alert_type
FROM station_occupancy LEFT JOIN (SELECT station_id, alert_type FROM critical_stations) USING (station_id)
WHERE isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180
