-- uses: judged_snapshots
SELECT * REPLACE (coalesce(commune, '') AS commune) FROM judged_snapshots WHERE capacity > 0 AND bikes IS NOT NULL
