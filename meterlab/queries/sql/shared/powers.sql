-- The known powers with repeats merged, and the days that have some in all 24 hours.
powers AS (
    SELECT meter_id, reading_ts, max(global_active_power) AS kw
    FROM power_readings
    WHERE global_active_power IS NOT NULL
    GROUP BY meter_id, reading_ts
),
full_days AS (
    SELECT meter_id, reading_ts::DATE AS day, avg(kw) AS avg_kw
    FROM powers
    GROUP BY meter_id, day
    HAVING count(DISTINCT hour(reading_ts)) = 24
)
