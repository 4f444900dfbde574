-- uses: global_summary
SELECT 'commune' AS scope, coalesce(commune, '') AS commune, count(station_id) AS total_stations,
       sum(num_bikes_available)::BIGINT AS total_bikes, sum(mechanical_available)::BIGINT AS total_mechanical,
       sum(ebike_available)::BIGINT AS total_ebike, sum(num_docks_available)::BIGINT AS total_docks,
       count(*) FILTER (occupancy_pct < 10) AS stations_quasi_vides,
       count(*) FILTER (occupancy_pct > 90) AS stations_quasi_pleines,
       round(sum(round(occupancy_pct * 10)) / count(occupancy_pct)) / 10 AS avg_occupancy_pct
FROM station_occupancy GROUP BY 2
UNION ALL
SELECT 'all', '', * FROM global_summary
