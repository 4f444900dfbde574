-- uses: station_readings
SELECT station_id, date_trunc('hour', snapshot_ts) AS hour_start,
       arg_max(exact_pct, snapshot_ts) AS level_pct, arg_max(state, snapshot_ts) AS state
FROM station_readings GROUP BY 1, 2
