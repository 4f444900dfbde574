-- uses: judged_snapshots
SELECT station_id, name, commune, count(*) FILTER (state = 'QUASI_VIDE') AS snapshots_quasi_vide,
       count(*) FILTER (state = 'QUASI_PLEINE') AS snapshots_quasi_pleine, count(*) AS total_snapshots
FROM judged_snapshots GROUP BY ALL
