-- uses: station_readings
WITH spans AS (
  SELECT *, least(next_ts, snapshot_ts + INTERVAL 1 HOUR) AS until_ts,
         unnest([snapshot_ts::DATE, snapshot_ts::DATE + 1]) AS service_date
  FROM station_readings WHERE next_ts IS NOT NULL),
pieces AS (
  SELECT *, epoch_us(least(until_ts, service_date + INTERVAL 1 DAY))
            - epoch_us(greatest(snapshot_ts, service_date::TIMESTAMP)) AS held
  FROM spans)
SELECT station_id, service_date, sum(held) / 1e6 AS observed_seconds,
       sum(if(state = 'QUASI_VIDE', held, 0)) / 1e6 AS seconds_quasi_vide,
       sum(if(state = 'QUASI_PLEINE', held, 0)) / 1e6 AS seconds_quasi_pleine
FROM pieces WHERE held > 0 GROUP BY 1, 2
