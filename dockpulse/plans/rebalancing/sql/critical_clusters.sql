-- uses: station_distances
WITH RECURSIVE reached (station_id, alert_type, member) AS (
  SELECT station_id, alert_type, station_id FROM placed_stations WHERE alert_type IS NOT NULL
  UNION
  SELECT reached.station_id, reached.alert_type, other_id
  FROM reached JOIN station_distances link ON link.station_id = member
  WHERE other_type = link.alert_type AND distance_m <= 500)
SELECT station_id, alert_type, min(member) AS cluster_id, count(*) AS cluster_stations FROM reached GROUP BY 1, 2
