-- uses: judged_snapshots
SELECT station_id, date_trunc('hour', snapshot_ts) AS hour_start, count(*) AS snapshots,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes,
       if(capacity > 0, round(1000e0 * sum(bikes) / (count(bikes) * capacity)) / 10, 0) AS avg_occupancy_pct,
       count(*) FILTER (state <> 'NORMAL') AS critical_snapshots
FROM judged_snapshots GROUP BY 1, 2, capacity
