-- uses: station_occupancy
SELECT *, if(occupancy_pct < 10, 'QUASI_VIDE', 'QUASI_PLEINE') AS alert_type
FROM station_occupancy WHERE occupancy_pct NOT BETWEEN 10 AND 90
