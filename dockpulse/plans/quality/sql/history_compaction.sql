SELECT station_id, snapshot_ts, * EXCLUDE (station_id, snapshot_ts)
FROM station_status
JOIN (SELECT max(id) AS id, count(*) AS copies,
             count(DISTINCT (num_bikes_available, num_docks_available, mechanical_available, ebike_available,
                             is_installed, is_renting, is_returning)) > 1 AS conflicting
      FROM station_status GROUP BY station_id, snapshot_ts) USING (id)
