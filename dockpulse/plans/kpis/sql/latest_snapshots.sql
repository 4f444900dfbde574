SELECT * FROM station_status
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_ts DESC, id DESC) = 1
