WITH marked AS (
  SELECT station_id, snapshot_ts,
         snapshot_ts <= lag(snapshot_ts) OVER (PARTITION BY station_id ORDER BY snapshot_ts) + INTERVAL 1 HOUR
           AS continues
  FROM station_status)
SELECT station_id, first_ts, max(snapshot_ts) AS last_ts, count(*) AS snapshots
FROM (SELECT *, max(if(continues, NULL, snapshot_ts)) OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS first_ts
      FROM marked)
GROUP BY 1, 2
