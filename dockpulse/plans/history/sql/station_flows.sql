-- uses: readings
SELECT station_id, date_trunc('hour', snapshot_ts) AS hour_start, count(*) AS steps,
       sum(greatest(bikes - bikes_before, 0))::BIGINT AS bikes_in,
       sum(greatest(bikes_before - bikes, 0))::BIGINT AS bikes_out, sum(bikes - bikes_before)::BIGINT AS net_flow
FROM readings WHERE micros_since <= 3600e6 GROUP BY 1, 2
