WITH readings AS (FROM power_readings), $clean
SELECT meter_id, shift_pct,
       round_even(round(shift_pct / 100 * kwh * 10, 8), 0) / 10 AS annual_kwh_shifted,
       round_even(round(shift_pct / 100 * kwh * 0.08 * 10, 8), 0) / 10 AS annual_savings_eur
FROM (
    SELECT meter_id, sum(shiftable_energy) AS kwh,
           unnest([0, 10, 25, 50, 75, 100])::BIGINT AS shift_pct
    FROM clean
    WHERE year = 2008
    GROUP BY meter_id
)
