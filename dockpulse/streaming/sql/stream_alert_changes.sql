-- uses: judged_snapshots
WITH counted AS (
  SELECT *, CASE WHEN occupancy_pct < 10 THEN 'QUASI_VIDE' WHEN occupancy_pct > 90 THEN 'QUASI_PLEINE'
                 ELSE 'NORMAL' END AS new_state
  FROM judged_snapshots
  QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY station_id ORDER BY ingested_at, id))
SELECT id, station_id, snapshot_ts, occupancy_pct,
       lag(new_state, 1, 'NORMAL') OVER (PARTITION BY station_id ORDER BY ingested_at, id) AS old_state, new_state
FROM counted QUALIFY old_state <> new_state
