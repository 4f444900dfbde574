-- uses: judged_snapshots
WITH days AS (SELECT DISTINCT snapshot_ts::DATE AS report_date FROM station_status),
states AS (
  SELECT * FROM days JOIN judged_snapshots ON snapshot_ts <= report_date + INTERVAL 8 HOUR
  QUALIFY row_number() OVER (PARTITION BY report_date, station_id ORDER BY snapshot_ts DESC, id DESC) = 1)
SELECT report_date, count(station_id) AS total_stations,
       sum(num_bikes_available)::BIGINT AS total_bikes, sum(mechanical_available)::BIGINT AS total_mechanical,
       sum(ebike_available)::BIGINT AS total_ebike, sum(num_docks_available)::BIGINT AS total_docks,
       count(*) FILTER (occupancy_pct < 10) AS stations_quasi_vides,
       count(*) FILTER (occupancy_pct > 90) AS stations_quasi_pleines,
       round(sum(round(occupancy_pct * 10)) / count(occupancy_pct)) / 10 AS avg_occupancy_pct
FROM days LEFT JOIN states USING (report_date) GROUP BY report_date
