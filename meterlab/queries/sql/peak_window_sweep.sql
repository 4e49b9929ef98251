WITH readings AS (FROM power_readings), $clean,
hours AS (
    SELECT *, hour_of_day >= peak_start AND hour_of_day < peak_end AS in_peak
    FROM (
        SELECT *, unnest(range(24)) AS hour_of_day
        FROM (
            SELECT peak_start::INT AS peak_start, unnest(range(peak_start + 1, 25))::INT AS peak_end
            FROM range(24) AS starts(peak_start)
        )
    ) LEFT JOIN (
        SELECT hour_of_day, sum(energy) AS kwh FROM clean WHERE year = 2008 GROUP BY hour_of_day
    ) USING (hour_of_day)
)
SELECT peak_start, peak_end, coalesce(sum(kwh) FILTER (in_peak), 0) AS peak_kwh,
       coalesce(sum(kwh) FILTER (NOT in_peak), 0) AS offpeak_kwh,
       0.20 * peak_kwh + 0.12 * offpeak_kwh AS cost_eur
FROM hours
GROUP BY peak_start, peak_end
