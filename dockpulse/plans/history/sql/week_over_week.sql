-- uses: counted_snapshots
WITH weeks AS (
  SELECT station_id, date_trunc('week', snapshot_ts)::DATE AS week_start, count(*) AS snapshots,
         round(1000e0 * count(*) FILTER (state <> 'NORMAL') / count(*)) / 10 AS critical_pct,
         round(1000e0 * sum(bikes) / sum(capacity)) / 10 AS avg_occupancy_pct
  FROM counted_snapshots GROUP BY 1, 2)
SELECT this.*, round(this.critical_pct - earlier.critical_pct, 1) AS critical_change
FROM weeks this
LEFT JOIN weeks earlier ON earlier.station_id = this.station_id AND earlier.week_start = this.week_start - 7
