WITH checks (table_name, rule, broken) AS (
  SELECT 'stations', 'primary_key', count(station_id) OVER (PARTITION BY station_id) <> 1 FROM stations
  UNION ALL SELECT 'station_status', 'primary_key', count(id) OVER (PARTITION BY id) <> 1 FROM station_status
  UNION ALL SELECT 'ingestion_runs', 'primary_key', count(run_id) OVER (PARTITION BY run_id) <> 1 FROM ingestion_runs
  UNION ALL SELECT 'stations', 'not_null', station_id IS NULL OR first_seen_at IS NULL OR last_updated_at IS NULL
            FROM stations
  UNION ALL SELECT 'station_status', 'not_null',
                   id IS NULL OR station_id IS NULL OR snapshot_ts IS NULL OR ingested_at IS NULL
            FROM station_status
  UNION ALL SELECT 'ingestion_runs', 'not_null',
                   run_id IS NULL OR source IS NULL OR started_at IS NULL OR status IS NULL
            FROM ingestion_runs
  UNION ALL SELECT 'stations', 'name_length', length(name) > 512 FROM stations
  UNION ALL SELECT 'stations', 'commune_length', length(commune) > 255 FROM stations
  UNION ALL SELECT 'stations', 'code_insee_length', length(code_insee) > 10 FROM stations
  UNION ALL SELECT 'ingestion_runs', 'source_length', length(source) > 255 FROM ingestion_runs
  UNION ALL SELECT 'ingestion_runs', 'status_length', length(status) > 50 FROM ingestion_runs
  UNION ALL SELECT 'station_status', 'station_reference',
                   station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
            FROM station_status WHERE station_id IS NOT NULL
  UNION ALL SELECT 'station_status', 'run_reference',
                   run_id NOT IN (SELECT run_id FROM ingestion_runs WHERE run_id IS NOT NULL)
            FROM station_status WHERE run_id IS NOT NULL),
rules AS (
  SELECT table_name, unnest(['primary_key', 'not_null'] || own_rules) AS rule
  FROM (VALUES ('stations', ['name_length', 'commune_length', 'code_insee_length']),
               ('station_status', ['station_reference', 'run_reference']),
               ('ingestion_runs', ['source_length', 'status_length'])) own (table_name, own_rules))
SELECT table_name, rule, count(broken) AS rows_checked, count(*) FILTER (broken) AS violations
FROM rules LEFT JOIN checks USING (table_name, rule) GROUP BY ALL
