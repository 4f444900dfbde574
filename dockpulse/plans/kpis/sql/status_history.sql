-- uses: judged_snapshots
SELECT id, station_id, snapshot_ts, num_bikes_available, num_docks_available, name, commune, capacity,
       dayofweek(snapshot_ts)::INT AS day_of_week, hour(snapshot_ts)::INT AS hour_of_day, occupancy_pct
FROM judged_snapshots
