-- uses: readings
WITH levels AS (
  SELECT station_id, date_trunc('hour', snapshot_ts) AS hour_start, arg_max(bikes, snapshot_ts) AS bikes
  FROM readings GROUP BY 1, 2),
tested AS (
  SELECT this.station_id, this.hour_start, this.bikes, naive.bikes AS naive, avg(earlier.bikes) AS trend
  FROM levels this
  JOIN levels naive ON naive.station_id = this.station_id AND naive.hour_start = this.hour_start - INTERVAL 1 HOUR
  JOIN levels earlier
    ON earlier.station_id = this.station_id AND earlier.hour_start < this.hour_start
   AND isodow(earlier.hour_start) = isodow(this.hour_start) AND hour(earlier.hour_start) = hour(this.hour_start)
  GROUP BY 1, 2, 3, 4)
SELECT station_id, count(*) AS hours_tested, avg(abs(trend - bikes)) AS trend_error,
       avg(abs(naive - bikes)) AS naive_error
FROM tested GROUP BY station_id
