SELECT coalesce(commune, '') AS commune, snapshot_ts::DATE AS service_date, count(*) AS snapshots,
       round(1000e0 * sum(ebike_available) / sum(num_bikes_available)) / 10 AS ebike_pct,
       round(1000e0 * count(*) FILTER (ebike_available <= 0) / count(*)) / 10 AS no_ebike_pct,
       count(DISTINCT station_id) FILTER (ebike_available <= 0) AS stations_short
FROM station_status JOIN stations USING (station_id)
WHERE num_bikes_available > 0 AND ebike_available IS NOT NULL GROUP BY 1, 2
