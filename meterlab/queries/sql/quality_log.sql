WITH readings AS (FROM power_readings), $clean,
counts AS (
    FROM (
        SELECT meter_id, count(*) AS meter_rows,
               count(*) FILTER (was_missing) AS missing_readings,
               count(*) FILTER (
                   voltage < 200 OR voltage > 260
                   OR least(kw, sub_metering_1, sub_metering_2, sub_metering_3) < 0
               ) AS out_of_range,
               count(*) FILTER (total_wh < submeter_sum_wh) AS unreconciled
        FROM clean
        GROUP BY meter_id
    ) UNPIVOT (n_rows FOR issue IN (missing_readings, out_of_range, unreconciled))
),
wording(issue, phrase, decision, rationale) AS (
    VALUES ('missing_readings', 'arrived without active power',
            'Estimate gaps of up to 15 rows by interpolation, and no others.',
            'Neighbours say much about a few minutes, but nothing about an outage.'),
           ('out_of_range', 'have an implausible voltage or a negative power or sub-meter',
            'Keep these rows unchanged and list them for review.',
            'They may show a real supply or meter fault, which dropping would hide.'),
           ('unreconciled', 'show more energy on the circuits than for the whole home',
            'Keep these rows and their negative remainder, and list them for review.',
            'The meters round differently, and clipping the remainder would bias totals.')
)
SELECT meter_id, issue, n_rows, 100 * n_rows / meter_rows AS pct,
       format('{} of {} readings {}.', n_rows, meter_rows, phrase) AS finding, decision, rationale
FROM counts JOIN wording USING (issue)
