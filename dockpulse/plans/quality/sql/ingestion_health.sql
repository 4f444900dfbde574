WITH successes AS (
  SELECT run_id, records_inserted AS inserted,
         (epoch_us(started_at) - epoch_us(lag(started_at) OVER in_time)) / 1e6 AS pause
  FROM ingestion_runs WHERE status = 'success'
  WINDOW in_time AS (PARTITION BY source ORDER BY started_at, run_id))
SELECT source, started_at::DATE AS run_date, count(*) AS runs, count(successes.run_id) AS successful_runs,
       count(*) FILTER (inserted = 0) AS empty_runs, coalesce(sum(inserted), 0)::BIGINT AS records_inserted,
       max(pause) AS longest_pause_seconds, count(*) FILTER (pause > 3600) AS long_pauses
FROM ingestion_runs LEFT JOIN successes USING (run_id) GROUP BY 1, 2
