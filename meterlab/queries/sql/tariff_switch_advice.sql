WITH readings AS (FROM power_readings), $clean
SELECT meter_id, year, 0.18 * sum(energy) AS flat_bill_eur, sum(cost) AS tou_bill_eur,
       0.08 * sum(shiftable_energy + if(is_peak, coalesce(sub_metering_2, 0) / 1000, 0))
           AS max_savings_eur,
       CASE WHEN round(tou_bill_eur, 9) < round(flat_bill_eur, 9) THEN 'switch_now'
            WHEN round(tou_bill_eur - max_savings_eur, 9) < round(flat_bill_eur, 9)
            THEN 'shift_first'
            ELSE 'stay_flat' END AS advice,
       if(advice = 'shift_first', 100 * (tou_bill_eur - flat_bill_eur) / max_savings_eur, NULL)
           AS break_even_pct
FROM clean
GROUP BY meter_id, year
