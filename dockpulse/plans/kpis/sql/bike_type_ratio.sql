-- uses: station_occupancy
SELECT station_id, name, mechanical_available, ebike_available, num_bikes_available,
       if(num_bikes_available > 0, round(1000e0 * ebike_available / num_bikes_available) / 10, 0) AS ebike_pct,
       snapshot_ts
FROM station_occupancy
