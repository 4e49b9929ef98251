-- The clean readings that each of `requests` selects, and their energy on every day in between.
selected AS (
    SELECT request_id, clean.*, hour_of_day >= peak_start AND hour_of_day < peak_end AS in_peak
    FROM requests JOIN clean USING (meter_id)
    WHERE CASE WHEN start_date IS NULL OR end_date IS NULL THEN year = 2008
               ELSE day BETWEEN start_date AND end_date END
),
selected_days AS (
    SELECT request_id, meter_id, day, coalesce(sum(energy), 0) AS kwh
    FROM (
        SELECT request_id, meter_id,
               unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM selected
        GROUP BY request_id, meter_id
    ) LEFT JOIN selected USING (request_id, meter_id, day)
    GROUP BY request_id, meter_id, day
),
kpis AS (
    SELECT request_id, meter_id,
           coalesce(n, 0) AS n_readings,
           coalesce(total, 0) AS total_kwh,
           coalesce(peak, 0) AS peak_kwh,
           coalesce(offpeak, 0) AS offpeak_kwh,
           peak_kwh * peak_rate + offpeak_kwh * off_peak_rate AS total_cost_eur,
           day AS peak_day,
           kwh AS peak_day_kwh,
           if(round(total_kwh, 9) = 0, 0, 100 * peak_kwh / total_kwh) AS peak_share_pct
    FROM requests
    LEFT JOIN (
        SELECT request_id, count(*) AS n, sum(energy) AS total,
               sum(energy) FILTER (in_peak) AS peak, sum(energy) FILTER (NOT in_peak) AS offpeak
        FROM selected
        GROUP BY request_id
    ) USING (request_id)
    LEFT JOIN (
        SELECT request_id, day, kwh
        FROM selected_days
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(kwh, 9) DESC, day) = 1
    ) USING (request_id)
)
