WITH readings AS (FROM power_readings), $clean,
homes AS (
    SELECT district_id, meter_id, 0.5 * 0.08 * sum(shiftable_energy) AS savings_eur
    FROM clean JOIN meters USING (meter_id)
    WHERE year = 2008 AND district_id IS NOT NULL
    GROUP BY district_id, meter_id
    HAVING round(savings_eur, 9) > 0
)
SELECT district_id,
       (row_number() OVER (district ORDER BY round(savings_eur, 9) DESC, meter_id))::INT
           AS position,
       meter_id, savings_eur,
       100 * savings_eur / sum(savings_eur) OVER district AS district_share_pct
FROM homes
WINDOW district AS (PARTITION BY district_id)
QUALIFY position <= 10
