-- uses: readings
WITH marked AS (
  SELECT *, bikes = bikes_before AND docks IS NOT DISTINCT FROM lag(docks) OVER in_time
            AND micros_since <= 7200e6 AS continues
  FROM readings WINDOW in_time AS (PARTITION BY station_id ORDER BY snapshot_ts)),
stretches AS (
  SELECT *, max(if(continues, NULL, snapshot_ts)) OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS start_ts
  FROM marked)
SELECT station_id, start_ts, max(snapshot_ts) AS end_ts, count(*) AS readings,
       bikes AS num_bikes_available, docks AS num_docks_available
FROM stretches WHERE bikes > 0 AND docks > 0
GROUP BY ALL HAVING end_ts >= start_ts + INTERVAL 6 HOUR
