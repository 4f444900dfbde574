-- uses: judged_snapshots, latest_snapshots
SELECT station_id, name, capacity, lat, lon, commune, num_bikes_available, num_docks_available,
       mechanical_available, ebike_available, snapshot_ts, occupancy_pct
FROM judged_snapshots WHERE id IN (SELECT id FROM latest_snapshots)
