-- uses: counted_snapshots
SELECT commune, hour(snapshot_ts)::INT AS hour_of_day, count(*) AS snapshots, quantile_disc(exact_pct, 0.1) AS p10,
       quantile_disc(exact_pct, 0.5) AS p50, quantile_disc(exact_pct, 0.9) AS p90
FROM counted_snapshots GROUP BY 1, 2
