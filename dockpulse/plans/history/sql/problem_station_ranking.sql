-- uses: counted_snapshots
WITH totals AS (
  SELECT commune, station_id, name, count(*) AS snapshots, count(*) FILTER (state <> 'NORMAL') AS critical_snapshots,
         count(DISTINCT snapshot_ts::DATE) FILTER (state <> 'NORMAL') AS critical_days,
         round(1000e0 * critical_snapshots / snapshots) / 10 AS critical_pct
  FROM counted_snapshots GROUP BY 1, 2, 3)
SELECT commune, row_number() OVER worst_first::INT AS priority_rank, * EXCLUDE (commune)
FROM totals WHERE critical_snapshots > 0
WINDOW worst_first AS (PARTITION BY commune ORDER BY critical_pct DESC, critical_snapshots DESC, station_id)
QUALIFY priority_rank <= 3
