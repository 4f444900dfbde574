-- uses: station_readings
WITH periods AS (
  SELECT station_id, hour(snapshot_ts) // 10 AS period, round(1000e0 * sum(bikes) / sum(capacity)) / 10 AS pct
  FROM station_readings WHERE isodow(snapshot_ts) <= 5 AND hour(snapshot_ts) % 10 <= 5 GROUP BY 1, 2)
SELECT station_id, max(pct) FILTER (period = 0) AS night_pct, max(pct) FILTER (period = 1) AS midday_pct,
       max(pct) FILTER (period = 2) AS evening_pct,
       round(midday_pct - night_pct, 1) AS morning_swing, round(evening_pct - midday_pct, 1) AS evening_swing,
       CASE WHEN morning_swing IS NULL THEN 'unknown' WHEN morning_swing <= -20 THEN 'empties'
            WHEN morning_swing >= 20 THEN 'fills' ELSE 'steady' END AS role
FROM periods GROUP BY station_id
