-- uses: history_compaction
SELECT station_id, snapshot_ts::DATE AS service_date, count(*) AS snapshots,
       count(*) FILTER (NOT is_installed OR NOT is_renting OR NOT is_returning) AS closed_snapshots,
       round(1000e0 * count(*) FILTER (is_installed AND is_renting AND num_bikes_available > 0) / count(*)) / 10
         AS can_take_pct,
       round(1000e0 * count(*) FILTER (is_installed AND is_returning AND num_docks_available > 0) / count(*)) / 10
         AS can_return_pct
FROM history_compaction GROUP BY 1, 2
