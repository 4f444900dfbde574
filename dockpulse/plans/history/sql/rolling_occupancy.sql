-- uses: station_readings
SELECT station_id, snapshot_ts, bikes AS num_bikes_available, count(*) OVER last_hour AS window_readings,
       round(1000e0 * sum(bikes) OVER last_hour / sum(capacity) OVER last_hour) / 10 AS avg_occupancy_pct,
       count(*) FILTER (state <> 'NORMAL') OVER last_hour AS critical_readings
FROM station_readings
WINDOW last_hour AS (PARTITION BY station_id ORDER BY snapshot_ts RANGE INTERVAL 1 HOUR PRECEDING)
