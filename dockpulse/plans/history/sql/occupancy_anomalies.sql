-- uses: readings
SELECT station_id, snapshot_ts, bikes AS num_bikes_available, peers, total / peers AS usual_bikes,
       (bikes - total / peers) / deviation AS z_score
FROM (SELECT *, count(*) OVER alike AS peers, sum(bikes) OVER alike AS total,
             sum(bikes::HUGEINT * bikes) OVER alike AS squares, stddev_samp(bikes) OVER alike AS deviation
      FROM readings WINDOW alike AS (PARTITION BY station_id, isodow(snapshot_ts) > 5, hour(snapshot_ts)))
WHERE (peers * bikes - total) * (peers * bikes - total) * (peers - 1) > 9 * peers * (peers * squares - total * total)
