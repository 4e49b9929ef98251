SELECT meter_id, hour(reading_ts) BETWEEN 6 AND 21 AS is_peak,
       round_even(round(1e3 * count(*) / sum(count(*)) OVER (PARTITION BY meter_id), 6), 0) / 1e3
           AS proportion
FROM (SELECT DISTINCT meter_id, reading_ts FROM power_readings)
GROUP BY meter_id, is_peak
