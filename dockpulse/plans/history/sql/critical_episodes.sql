-- uses: station_readings
WITH marked AS (
  SELECT *, state = lag(state) OVER in_time AND micros_since <= 3600e6 AS continues
  FROM station_readings WINDOW in_time AS (PARTITION BY station_id ORDER BY snapshot_ts)),
episodes AS (
  SELECT *, max(if(continues, NULL, snapshot_ts)) OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS start_ts
  FROM marked)
SELECT station_id, start_ts, max(snapshot_ts) AS end_ts, state AS alert_type, count(*) AS readings,
       last(if(next_ts <= snapshot_ts + INTERVAL 1 HOUR, next_ts, NULL) ORDER BY snapshot_ts) AS left_ts
FROM episodes WHERE state <> 'NORMAL' GROUP BY station_id, start_ts, state
