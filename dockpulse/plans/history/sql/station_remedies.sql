-- uses: counted_snapshots
SELECT station_id, capacity, count(*) AS days, count(*) FILTER (ran_empty) AS days_empty,
       count(*) FILTER (ran_full) AS days_full, count(*) FILTER (ran_empty AND ran_full) AS days_both,
       CASE WHEN 2 * days_both > days THEN 'more_docks'
            WHEN 2 * days_empty > days AND days_empty >= days_full THEN 'deliveries'
            WHEN 2 * days_full > days THEN 'pickups' ELSE 'none' END AS remedy
FROM (SELECT station_id, capacity, bool_or(state = 'QUASI_VIDE') AS ran_empty,
             bool_or(state = 'QUASI_PLEINE') AS ran_full
      FROM counted_snapshots WHERE bikes >= 0 GROUP BY 1, 2, snapshot_ts::DATE)
GROUP BY 1, 2
