-- uses: station_readings
SELECT station_id, mark_ts, snapshot_ts AS reading_ts, bikes AS num_bikes_available, occupancy_pct
FROM (SELECT *, unnest(range(date_trunc('hour', snapshot_ts), snapshot_ts + INTERVAL 1 HOUR, INTERVAL 15 MINUTE))
                AS mark_ts
      FROM station_readings)
WHERE mark_ts >= snapshot_ts
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY station_id, mark_ts)
