-- uses: judged_snapshots
SELECT station_id, dayofweek(snapshot_ts)::INT AS day_of_week, hour(snapshot_ts)::INT AS hour_of_day,
       if(capacity > 0, round(1000e0 * sum(bikes) / (count(bikes) * capacity)) / 10, 0) AS avg_occupancy_pct,
       count(*) AS nb_snapshots
FROM judged_snapshots GROUP BY 1, 2, 3, capacity
