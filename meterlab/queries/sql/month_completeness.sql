WITH readings AS (FROM power_readings), $clean,
months AS (
    SELECT meter_id, month, count(kw) AS n_readings, n_readings / 1440 AS days_of_data,
           n_readings >= 36000 AS is_complete
    FROM (
        SELECT meter_id, strftime(unnest(generate_series(
                   date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH
               )), '%Y-%m') AS month
        FROM clean
        GROUP BY meter_id
    ) LEFT JOIN clean USING (meter_id, month)
    GROUP BY meter_id, month
)
SELECT *,
       is_complete AND month = max(month) OVER (PARTITION BY meter_id, is_complete)
           AS is_latest_complete
FROM months
