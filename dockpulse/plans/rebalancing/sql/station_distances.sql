-- uses: placed_stations
SELECT a.station_id, a.alert_type, b.station_id AS other_id, b.alert_type AS other_type, b.occupancy_pct AS other_pct,
       round(2 * 6371000 * asin(sqrt(least(1,
         sin(radians(b.lat - a.lat) / 2) ^ 2
         + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))))::INT AS distance_m
FROM placed_stations a JOIN placed_stations b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
