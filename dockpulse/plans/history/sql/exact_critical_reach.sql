-- uses: judged_snapshots
WITH hits AS (
  SELECT snapshot_ts::DATE AS hit_date, station_id, count(*) AS snapshots
  FROM judged_snapshots WHERE state <> 'NORMAL' GROUP BY ALL)
SELECT service_date, sum(snapshots) FILTER (hit_date = service_date)::BIGINT AS critical_snapshots,
       count(*) FILTER (hit_date = service_date) AS stations_day,
       count(DISTINCT station_id) FILTER (hit_date >= service_date - 6) AS stations_7_days,
       count(DISTINCT station_id) AS stations_to_date
FROM (SELECT DISTINCT hit_date AS service_date FROM hits) JOIN hits ON hit_date <= service_date
GROUP BY service_date
