-- uses: top_critical
SELECT *, concat_ws(chr(10), '🚨 Station critique', name, printf('Occupation: %.1f%%', occupancy_pct),
                    'Alerte: ' || alert_type) AS message
FROM top_critical WHERE name <> ''
