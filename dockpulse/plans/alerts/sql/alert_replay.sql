-- uses: judged_snapshots
WITH ticks AS (
  SELECT unnest(generate_series(date_trunc('hour', min(snapshot_ts)), max(snapshot_ts), INTERVAL 5 MINUTE)) AS tick
  FROM station_status),
shown AS (
  SELECT station_id, snapshot_ts, occupancy_pct FROM judged_snapshots
  QUALIFY id = max(id) OVER (PARTITION BY station_id, snapshot_ts)),
critical AS (
  SELECT grid.*, occupancy_pct,
         row_number() OVER (PARTITION BY tick ORDER BY occupancy_pct, grid.station_id) <= 10 AS selected
  FROM (SELECT station_id, name, tick FROM stations, ticks) grid
  ASOF JOIN shown ON grid.station_id = shown.station_id AND tick >= snapshot_ts
  WHERE occupancy_pct NOT BETWEEN 10 AND 90)
SELECT station_id, count(*) FILTER (occupancy_pct < 10) AS ticks_quasi_vide,
       count(*) FILTER (occupancy_pct > 90) AS ticks_quasi_pleine, count(*) FILTER (selected) AS ticks_selected,
       min(tick) FILTER (selected) AS first_selected_ts, count(*) FILTER (selected AND name <> '') AS alerts_sent
FROM critical GROUP BY station_id
