SELECT *, split_part(object_key, '/', 1) AS network,
       try_strptime(right(object_key, 20), '%Y%m%dT%H%M%S.json') AS poll_ts,
       regexp_extract(object_key, 'station_(information|status)_[^_]*$', 1) AS feed
FROM feed_files
WHERE network <> '' AND feed <> '' AND year(poll_ts) > 0
  AND object_key = network || strftime(poll_ts, '/%Y/%m/%d/station_') || feed
                           || strftime(poll_ts, '_%Y%m%dT%H%M%S.json')
