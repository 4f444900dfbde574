-- uses: critical_alerts
SELECT * FROM critical_alerts
