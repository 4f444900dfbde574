-- uses: critical_stations
SELECT station_id, row_number() OVER (ORDER BY occupancy_pct, station_id)::INT AS alert_rank,
       name, commune, occupancy_pct, alert_type
FROM critical_stations QUALIFY alert_rank <= 10
