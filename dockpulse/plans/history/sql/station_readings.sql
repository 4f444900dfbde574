-- uses: readings, judged_snapshots
SELECT readings.*, capacity, exact_pct, occupancy_pct, state
FROM readings JOIN judged_snapshots USING (id) WHERE capacity > 0
