WITH $powers,
windows AS (
    SELECT meter_id, strftime(reading_ts, '%Y-%m') AS month, avg(kw) OVER span AS peak_demand_kw,
           reading_ts AS window_end_ts
    FROM powers
    WINDOW span AS (
        PARTITION BY meter_id ORDER BY epoch_us(reading_ts) RANGE 15 * 60000000 - 1 PRECEDING
    )
    QUALIFY count(*) OVER span >= 15
)
SELECT * FROM windows
QUALIFY row_number() OVER (
    PARTITION BY meter_id, month ORDER BY round(peak_demand_kw, 9) DESC, window_end_ts
) = 1
