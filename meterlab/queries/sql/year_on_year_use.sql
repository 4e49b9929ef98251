WITH readings AS (FROM power_readings), $clean,
months AS (
    SELECT meter_id, date_trunc('month', day) AS first_day, 24 * avg(kw) AS kwh_per_day
    FROM clean
    WHERE kw IS NOT NULL
    GROUP BY meter_id, first_day
)
SELECT this.meter_id, strftime(this.first_day, '%Y-%m') AS month, this.kwh_per_day,
       past.kwh_per_day AS prior_kwh_per_day,
       if(past.kwh_per_day > 0, this.kwh_per_day / past.kwh_per_day, NULL) AS ratio
FROM months AS this
LEFT JOIN months AS past
    ON past.meter_id = this.meter_id AND past.first_day = this.first_day - INTERVAL 1 YEAR
