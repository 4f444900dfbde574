SELECT source, count(*) AS snapshots, count(*) FILTER (seconds > 300) AS late_snapshots,
       max(seconds) AS max_lag_seconds, quantile_disc(seconds, 0.5) AS p50_seconds,
       quantile_disc(seconds, 0.95) AS p95_seconds, quantile_disc(seconds, 0.99) AS p99_seconds
FROM (SELECT coalesce(source, '') AS source, (epoch_us(ingested_at) - epoch_us(snapshot_ts)) / 1e6 AS seconds
      FROM station_status LEFT JOIN ingestion_runs USING (run_id))
GROUP BY source
