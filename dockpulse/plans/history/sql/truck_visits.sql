-- uses: station_readings
SELECT station_id, snapshot_ts AS visit_ts, bikes_before, bikes AS bikes_after,
       if(bikes > bikes_before, 'delivery', 'pickup') AS kind,
       lag(state) OVER in_time <> 'NORMAL' AND state = 'NORMAL' AS relieved,
       min(snapshot_ts) FILTER (state <> 'NORMAL') OVER (in_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
         AS next_critical_ts
FROM station_readings
WINDOW in_time AS (PARTITION BY station_id ORDER BY snapshot_ts)
QUALIFY micros_since <= 600e6 AND abs(bikes - bikes_before) >= greatest(5, capacity / 3)
