-- uses: hourly_levels
SELECT this.station_id, this.hour_start, earlier.level_pct AS previous_pct, this.level_pct AS actual_pct
FROM hourly_levels this
JOIN hourly_levels earlier
  ON earlier.station_id = this.station_id AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
WHERE this.hour_start >= (SELECT max(snapshot_ts)::DATE - 2 FROM station_status)
