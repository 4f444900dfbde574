-- uses: hourly_trend
WITH marked AS (
  SELECT *, ingested_at::DATE < last_day AS is_old, if(is_old, bikes, NULL) AS old_bikes
  FROM judged_snapshots, (SELECT max(ingested_at)::DATE AS last_day FROM station_status)),
touched AS (
  SELECT station_id, dayofweek(snapshot_ts)::INT AS day_of_week, hour(snapshot_ts)::INT AS hour_of_day,
         count(*) FILTER (is_old) AS old_nb_snapshots,
         CASE WHEN capacity > 0 THEN round(1000e0 * sum(old_bikes) / (count(old_bikes) * capacity)) / 10
              WHEN bool_or(is_old) THEN 0 END AS old_avg_occupancy_pct
  FROM marked GROUP BY 1, 2, 3, capacity HAVING NOT bool_and(is_old))
SELECT touched.*, nb_snapshots, avg_occupancy_pct
FROM touched JOIN hourly_trend USING (station_id, day_of_week, hour_of_day)
