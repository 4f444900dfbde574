-- uses: station_occupancy
SELECT station_id, name, lat, lon, occupancy_pct FROM station_occupancy WHERE lat IS NOT NULL AND lon IS NOT NULL
