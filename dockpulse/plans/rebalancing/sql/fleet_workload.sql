-- uses: alert_triage
WITH items AS (
  SELECT network, num_bikes_available::BIGINT - capacity // 2 AS spare, NULL AS truck_id, NULL AS stops
  FROM alert_triage JOIN critical_stations USING (station_id) LEFT JOIN station_networks USING (station_id)
  WHERE verdict = 'actionable'
  UNION ALL
  SELECT network, NULL, truck_id,
         if(yard_lat BETWEEN -90 AND 90 AND yard_lon BETWEEN -180 AND 180 AND max_bikes > 0 AND shift_minutes > 0
            AND metres_per_minute > 0 AND stop_minutes > 0, shift_minutes // stop_minutes, NULL)
  FROM trucks)
SELECT lower(coalesce(network, '')) AS network, count(spare) AS stations_due,
       sum(greatest(-spare, 0))::BIGINT AS bikes_to_deliver, sum(greatest(spare, 0))::BIGINT AS bikes_to_collect,
       count(truck_id) AS trucks, count(stops) AS usable_trucks, coalesce(sum(stops), 0)::BIGINT AS most_stops,
       stations_due > most_stops AS short_of_trucks
FROM items GROUP BY 1
