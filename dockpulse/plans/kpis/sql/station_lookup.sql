-- uses: station_occupancy
SELECT station_id, name, commune, capacity, num_bikes_available, num_docks_available,
       mechanical_available, ebike_available, snapshot_ts, occupancy_pct
FROM station_occupancy WHERE contains(lower(name), 'gare')
