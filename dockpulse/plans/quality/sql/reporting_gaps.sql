SELECT *, (epoch_us(coalesce(next_seen_ts, (SELECT max(snapshot_ts) FROM station_status))) - epoch_us(last_seen_ts))
          / 1e6 AS gap_seconds
FROM (SELECT station_id, snapshot_ts AS last_seen_ts,
             lead(snapshot_ts) OVER (PARTITION BY station_id ORDER BY snapshot_ts) AS next_seen_ts
      FROM station_status)
WHERE gap_seconds > 7200
