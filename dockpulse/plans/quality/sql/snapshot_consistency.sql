WITH judged AS (
  SELECT station_id,
         [num_bikes_available, num_docks_available, mechanical_available, ebike_available] AS counts,
         list_count(counts) < 4 AS has_null, list_min(counts) < 0 AS has_negative,
         mechanical_available::BIGINT + ebike_available <> num_bikes_available AS mismatched,
         capacity > 0 AND num_bikes_available > capacity AS overfull,
         capacity > 0 AND num_bikes_available::BIGINT + num_docks_available < capacity AS short_of_docks
  FROM station_status LEFT JOIN stations USING (station_id))
SELECT station_id, count(*) AS snapshots, count(*) FILTER (has_null) AS null_counts,
       count(*) FILTER (has_negative) AS negative_counts, count(*) FILTER (mismatched) AS type_mismatches,
       count(*) FILTER (overfull) AS over_capacity, count(*) FILTER (short_of_docks) AS missing_docks,
       count(*) FILTER (has_null OR has_negative OR mismatched OR overfull OR short_of_docks) AS faulty_snapshots
FROM judged GROUP BY station_id
