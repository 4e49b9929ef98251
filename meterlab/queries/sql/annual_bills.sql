WITH readings AS (FROM power_readings), $clean, $years
SELECT meter_id, year, round_even(round(COLUMNS(* EXCLUDE (meter_id, year)) * 10, 8), 0) / 10
FROM (
    SELECT meter_id, year, energy AS kwh, peak_energy AS peak_kwh, offpeak_energy AS offpeak_kwh,
           0.18 * energy AS flat_bill_eur, cost AS tou_bill_eur,
           tou_bill_eur - flat_bill_eur AS tou_vs_flat_eur
    FROM years
)
