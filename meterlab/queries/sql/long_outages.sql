WITH readings AS (FROM power_readings), $outages,
valued AS (
    SELECT meter_id, gap_id,
           avg(global_active_power / 60) OVER (
               PARTITION BY meter_id, hour(reading_ts), isodow(reading_ts) >= 6
           ) AS kwh
    FROM runs
)
SELECT meter_id, start_ts, end_ts, n_rows, resumed_ts, sum(kwh) AS estimated_kwh
FROM outages JOIN valued USING (meter_id, gap_id)
GROUP BY ALL
