-- uses: critical_episodes, station_readings
WITH spells AS (
  SELECT coalesce(stations.commune, '') AS commune, alert_type, next_reading.state AS next_state,
         ceil((epoch_us(coalesce(left_ts, end_ts)) - epoch_us(start_ts)) / 60e6)::BIGINT AS lasted
  FROM critical_episodes AS spell
  JOIN stations USING (station_id)
  LEFT JOIN station_readings AS next_reading
    ON next_reading.station_id = spell.station_id AND next_reading.snapshot_ts = spell.left_ts)
SELECT commune, alert_type, count(*) AS episodes, count(*) FILTER (next_state = 'NORMAL') AS recovered,
       count(*) FILTER (next_state <> 'NORMAL') AS flipped, count(*) FILTER (next_state IS NULL) AS unfinished,
       max(lasted) AS longest_minutes,
       quantile_disc(lasted, 0.5) FILTER (next_state = 'NORMAL') AS median_minutes,
       quantile_disc(lasted, 0.9) FILTER (next_state = 'NORMAL') AS p90_minutes
FROM spells GROUP BY 1, 2
