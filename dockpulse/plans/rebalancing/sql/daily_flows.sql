-- uses: station_flows
SELECT station_id, capacity, if(isodow(hour_start::DATE) > 5, 'weekend', 'weekday') AS day_type,
       list(net_flow ORDER BY hour_start) AS flows
FROM station_flows JOIN stations USING (station_id) WHERE capacity > 0
GROUP BY station_id, capacity, hour_start::DATE HAVING count(*) >= 18
