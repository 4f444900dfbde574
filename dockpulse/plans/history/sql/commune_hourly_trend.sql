-- uses: counted_snapshots
SELECT commune, dayofweek(snapshot_ts)::INT AS day_of_week, hour(snapshot_ts)::INT AS hour_of_day,
       count(*) AS nb_snapshots, count(DISTINCT station_id) AS nb_stations,
       round(1000e0 * sum(bikes) / sum(capacity)) / 10 AS occupancy_pct,
       round(1000e0 * count(*) FILTER (state = 'QUASI_VIDE') / count(*)) / 10 AS quasi_vide_pct,
       round(1000e0 * count(*) FILTER (state = 'QUASI_PLEINE') / count(*)) / 10 AS quasi_pleine_pct
FROM counted_snapshots GROUP BY 1, 2, 3
