-- uses: station_occupancy, hourly_trend
SELECT o.station_id, snapshot_ts, occupancy_pct,
       this.avg_occupancy_pct AS usual_now_pct, coming.avg_occupancy_pct AS usual_next_pct,
       round(occupancy_pct + usual_next_pct - usual_now_pct, 1) AS projected_pct,
       if(projected_pct < 10, 'QUASI_VIDE', 'QUASI_PLEINE') AS alert_type
FROM station_occupancy o
JOIN hourly_trend this
  ON this.station_id = o.station_id AND this.day_of_week = dayofweek(snapshot_ts)
 AND this.hour_of_day = hour(snapshot_ts)
JOIN hourly_trend coming
  ON coming.station_id = o.station_id AND coming.day_of_week = dayofweek(snapshot_ts + INTERVAL 1 HOUR)
 AND coming.hour_of_day = hour(snapshot_ts + INTERVAL 1 HOUR)
WHERE capacity > 0 AND occupancy_pct BETWEEN 10 AND 90 AND projected_pct NOT BETWEEN 10 AND 90
