-- uses: hourly_levels
SELECT *, transitions / sum(transitions) OVER (PARTITION BY hour_of_day, from_state) AS probability
FROM (SELECT hour(this.hour_start)::INT AS hour_of_day, this.state AS from_state, later.state AS to_state,
             count(*) AS transitions
      FROM hourly_levels this
      JOIN hourly_levels later
        ON later.station_id = this.station_id AND later.hour_start = this.hour_start + INTERVAL 1 HOUR
      GROUP BY ALL)
