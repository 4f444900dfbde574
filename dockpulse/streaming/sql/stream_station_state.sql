-- uses: latest_snapshots
SELECT station_id, * EXCLUDE (station_id, run_id, ingested_at) FROM latest_snapshots
