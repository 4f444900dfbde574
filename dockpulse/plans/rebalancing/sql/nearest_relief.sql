-- uses: station_distances
WITH helpers AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, other_id) AS nth
  FROM station_distances
  WHERE distance_m <= 1000 AND if(alert_type = 'QUASI_VIDE', other_pct > 50, other_pct < 50)
  QUALIFY nth <= 3)
SELECT station_id, coalesce(nth, 0)::INT AS helper_rank, alert_type, other_id AS helper_id, distance_m,
       other_pct AS helper_occupancy_pct
FROM placed_stations LEFT JOIN helpers USING (station_id, alert_type) WHERE alert_type IS NOT NULL
