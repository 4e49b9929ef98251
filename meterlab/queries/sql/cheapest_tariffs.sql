WITH readings AS (FROM power_readings), $clean,
bills AS (
    SELECT meter_id, year, tariff_id, tariff_name,
           sum(energy * if(
               hour_of_day >= peak_start AND hour_of_day < peak_end, peak_rate, off_peak_rate
           )) AS bill_eur
    FROM clean JOIN (SELECT *, unnest(range(24)) AS hour_of_day FROM tariffs) USING (hour_of_day)
    WHERE kw IS NOT NULL
    GROUP BY meter_id, year, tariff_id, tariff_name
)
SELECT meter_id, year,
       (row_number() OVER (PARTITION BY meter_id, year ORDER BY round(bill_eur, 9), tariff_id))::INT
           AS position,
       tariff_id, tariff_name, bill_eur
FROM bills
QUALIFY position <= 3
