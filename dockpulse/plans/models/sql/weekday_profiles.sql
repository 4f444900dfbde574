-- uses: station_readings
SELECT station_id, list(pct ORDER BY hour_of_day) AS profile
FROM (SELECT station_id, hour(snapshot_ts) AS hour_of_day, avg(exact_pct) AS pct
      FROM station_readings WHERE isodow(snapshot_ts) <= 5 GROUP BY 1, 2)
GROUP BY station_id HAVING count(*) = 24
