WITH readings AS (FROM power_readings), $clean,
contracts AS (
    FROM tariff_switches
    QUALIFY row_number() OVER (PARTITION BY meter_id, valid_from ORDER BY switch_id DESC) = 1
),
priced AS (
    SELECT clean.meter_id, month, energy,
           if(hour_of_day >= peak_start AND hour_of_day < peak_end, peak_rate, off_peak_rate)
               AS rate
    FROM clean
    ASOF LEFT JOIN contracts ON clean.meter_id = contracts.meter_id AND day >= valid_from
    LEFT JOIN tariffs USING (tariff_id)
)
SELECT meter_id, month, sum(if(rate IS NULL, 0, energy)) AS priced_kwh,
       sum(if(rate IS NULL, energy, 0)) AS unpriced_kwh, coalesce(sum(energy * rate), 0) AS bill_eur
FROM priced
GROUP BY meter_id, month
