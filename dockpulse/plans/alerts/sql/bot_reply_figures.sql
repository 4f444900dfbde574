-- uses: top_critical, global_summary
WITH stripped AS (
  SELECT DISTINCT update_id, chat_id, regexp_replace(lower(message_text), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS words
  FROM bot_messages),
asked AS (
  SELECT *, regexp_extract(words, '^[^\t-\r ]*') AS command, regexp_replace(words, '^[^\t-\r ]*[\t-\r ]*', '') AS term
  FROM stripped),
found AS (
  SELECT update_id, 1 AS line, station_id
  FROM asked JOIN station_occupancy ON command = '/station' AND term <> '' AND contains(lower(name), term)
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY length(name), station_id) = 1
  UNION ALL
  SELECT update_id, alert_rank, station_id FROM asked JOIN top_critical ON command = '/top_critiques')
SELECT update_id, coalesce(line, 1) AS line, chat_id, command, station_id,
       if(command = '/kpi', (SELECT total_bikes FROM global_summary), num_bikes_available) AS bikes,
       if(command = '/kpi', (SELECT avg_occupancy_pct FROM global_summary), occupancy_pct) AS occupancy_pct
FROM asked LEFT JOIN found USING (update_id) LEFT JOIN station_occupancy USING (station_id)
WHERE command IN ('/kpi', '/top_critiques', '/station')
