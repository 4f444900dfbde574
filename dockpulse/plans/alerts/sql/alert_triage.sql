-- uses: critical_stations
SELECT station_id, occupancy_pct, alert_type,
       (epoch_us(horizon) - epoch_us(snapshot_ts)) / 1e6 AS age_seconds,
       CASE WHEN coalesce(capacity, 0) <= 0 THEN 'no_capacity'
            WHEN age_seconds > 7200 THEN 'stale'
            WHEN NOT is_installed OR NOT if(alert_type = 'QUASI_VIDE', is_renting, is_returning) THEN 'closed'
            ELSE 'actionable' END AS verdict
FROM critical_stations JOIN latest_snapshots USING (station_id, snapshot_ts),
     (SELECT max(snapshot_ts) AS horizon FROM station_status)
