-- uses: poll_files
SELECT network, poll_ts, max(landed_at) FILTER (feed = 'information') AS information_landed_at,
       max(landed_at) FILTER (feed = 'status') AS status_landed_at,
       CASE WHEN information_landed_at IS NULL THEN 'no_information' WHEN status_landed_at IS NULL THEN 'no_status'
            WHEN max(landed_at) <= poll_ts + INTERVAL 300 SECOND THEN 'on_time' ELSE 'late' END AS outcome
FROM poll_files GROUP BY 1, 2
