SELECT meter_id, month, coalesce(old, 0) AS bill_before_eur, coalesce(new, 0) AS bill_after_eur
FROM (
    WITH readings AS (FROM power_readings), $clean
    SELECT meter_id, month, sum(cost) AS old FROM clean GROUP BY meter_id, month
) FULL JOIN (
    WITH $updated, readings AS (FROM updated), $clean
    SELECT meter_id, month, sum(cost) AS new FROM clean GROUP BY meter_id, month
) USING (meter_id, month)
WHERE round(abs(bill_after_eur - bill_before_eur), 9) >= 0.01
