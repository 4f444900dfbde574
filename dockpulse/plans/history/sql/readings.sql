SELECT *, epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER in_time) AS micros_since,
       lag(bikes) OVER in_time AS bikes_before, lead(snapshot_ts) OVER in_time AS next_ts
FROM (SELECT id, station_id, snapshot_ts, num_bikes_available AS bikes, num_docks_available AS docks
      FROM station_status WHERE num_bikes_available >= 0
      QUALIFY id = max(id) OVER (PARTITION BY station_id, snapshot_ts))
WINDOW in_time AS (PARTITION BY station_id ORDER BY snapshot_ts)
