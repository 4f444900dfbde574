SELECT run_id, source, records_received, records_inserted, coalesce(found, 0) AS rows_found,
       CASE WHEN ingestion_runs.run_id IS NULL THEN 'unknown_run'
            WHEN status <> 'success' OR finished_at IS NULL THEN 'not_finished'
            WHEN records_received IS NULL OR records_inserted IS NULL THEN 'no_counter'
            WHEN records_inserted <> rows_found THEN 'rows_differ'
            WHEN records_received <> records_inserted THEN 'counters_differ' END AS problem
FROM ingestion_runs
FULL JOIN (SELECT run_id, count(*) AS found FROM station_status WHERE run_id IS NOT NULL GROUP BY 1) USING (run_id)
WHERE problem IS NOT NULL
