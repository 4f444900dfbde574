SELECT *,
       CASE WHEN exact_pct < 10 THEN 'QUASI_VIDE' WHEN exact_pct > 90 THEN 'QUASI_PLEINE' ELSE 'NORMAL' END AS state
FROM (SELECT *, num_bikes_available::BIGINT AS bikes,
             if(capacity > 0, 100e0 * num_bikes_available / capacity, 0) AS exact_pct,
             if(capacity > 0, round(1000e0 * num_bikes_available / capacity) / 10, 0) AS occupancy_pct
      FROM station_status JOIN stations USING (station_id))
