$merged,
$runs,
-- Each cell with the nearest known values of its measure.
cells AS (
    SELECT *,
           max(if(value IS NULL, NULL, {ts: reading_ts, value: value, row_no: row_no}))
               OVER (PARTITION BY meter_id, column_name ORDER BY reading_ts) AS earlier,
           min(if(value IS NULL, NULL, {ts: reading_ts, value: value}))
               OVER (PARTITION BY meter_id, column_name ORDER BY reading_ts DESC) AS later
    FROM runs UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        global_active_power, global_reactive_power, voltage, global_intensity,
        sub_metering_1, sub_metering_2, sub_metering_3
    ))
),
estimates AS (
    SELECT meter_id, reading_ts, column_name,
           earlier.value + coalesce((later.value - earlier.value) * (
               (epoch_us(reading_ts) - epoch_us(earlier.ts))
               / (epoch_us(later.ts) - epoch_us(earlier.ts))
           ), 0) AS filled_value,
           earlier.ts AS before_ts,
           later.ts AS after_ts
    FROM cells
    WHERE value IS NULL AND is_missing AND run_size <= 15 AND row_no - earlier.row_no <= 15
),
filled AS (
    SELECT meter_id, reading_ts,
           coalesce(global_active_power, cell['global_active_power']) AS global_active_power,
           coalesce(global_reactive_power, cell['global_reactive_power']) AS global_reactive_power,
           coalesce(voltage, cell['voltage']) AS voltage,
           coalesce(global_intensity, cell['global_intensity']) AS global_intensity,
           coalesce(sub_metering_1, cell['sub_metering_1']) AS sub_metering_1,
           coalesce(sub_metering_2, cell['sub_metering_2']) AS sub_metering_2,
           coalesce(sub_metering_3, cell['sub_metering_3']) AS sub_metering_3,
           merged.global_active_power IS NULL AS was_missing
    FROM merged
    LEFT JOIN (
        SELECT meter_id, reading_ts, map_from_entries(list((column_name, filled_value))) AS cell
        FROM estimates
        GROUP BY meter_id, reading_ts
    ) USING (meter_id, reading_ts)
),
-- The clean readings, with the energies and calendar parts that the queries group by.
clean AS (
    SELECT *,
           global_active_power * 1000 / 60 AS total_wh,
           sub_metering_1 + sub_metering_2 + sub_metering_3 AS submeter_sum_wh,
           total_wh - submeter_sum_wh AS unmetered_wh,
           global_active_power AS kw,
           year(reading_ts)::INT AS year,
           strftime(reading_ts, '%Y-%m') AS month,
           reading_ts::DATE AS day,
           hour(reading_ts)::INT AS hour_of_day,
           isodow(reading_ts) >= 6 AS is_weekend,
           hour_of_day BETWEEN 6 AND 21 AS is_peak,
           coalesce(kw / 60, 0) AS energy,
           if(is_peak, energy, 0) AS peak_energy,
           if(is_peak, 0, energy) AS offpeak_energy,
           energy * if(is_peak, 0.20, 0.12) AS cost,
           if(is_peak, coalesce(sub_metering_3, 0) / 1000, 0) AS shiftable_energy
    FROM filled
)
