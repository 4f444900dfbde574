-- uses: station_occupancy
WITH queued AS (
  SELECT *, sum(abs(surplus)) OVER (PARTITION BY commune, surplus > 0 ORDER BY abs(surplus) DESC, station_id) AS up_to
  FROM (SELECT commune, station_id, num_bikes_available - capacity // 2 AS surplus
        FROM station_occupancy WHERE capacity > 0 AND num_bikes_available >= 0 AND commune <> ''))
SELECT giver.station_id AS from_station_id, taker.station_id AS to_station_id, commune,
       (least(giver.up_to, taker.up_to) - greatest(giver.up_to - giver.surplus, taker.up_to + taker.surplus))::BIGINT
         AS bikes
FROM queued giver JOIN queued taker USING (commune)
WHERE giver.surplus > 0 AND taker.surplus < 0 AND bikes > 0
