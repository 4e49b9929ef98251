-- Sums for every year from a meter's first to its last.
years AS (
    SELECT meter_id, year, coalesce(sum(COLUMNS('energy|cost')), 0)
    FROM (
        SELECT meter_id, unnest(generate_series(min(year), max(year)))::INT AS year
        FROM clean
        GROUP BY meter_id
    ) LEFT JOIN clean USING (meter_id, year)
    GROUP BY meter_id, year
)
