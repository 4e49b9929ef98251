-- The delivered lines split into trimmed fields, then the verdict on each line and file.
split_lines AS (
    SELECT *,
           list_transform(
               string_split(line_text, ';'), lambda f: trim(f, ' ' || chr(13) || chr(65279))
           ) AS fields
    FROM meter_file_lines
),
headers AS (
    SELECT file_id,
           list_transform(fields, lambda f: lower(f)) AS names,
           ['date', 'time', 'global_active_power', 'global_reactive_power', 'voltage',
            'global_intensity', 'sub_metering_1', 'sub_metering_2', 'sub_metering_3'] AS expected
    FROM split_lines
    WHERE line_no = 1 AND list_sort(names) = list_sort(expected)
),
data_lines AS (
    SELECT file_id, line_no, meter_id, len(fields) AS n_fields,
           list_transform(expected, lambda name: fields[list_position(names, name)]) AS ordered
    FROM split_lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND fields <> ['']
),
judged_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(ordered[1], '\d\d?/\d\d?/\d{4}')
                 AND ordered[1] NOT LIKE '%/0000'
                 AND regexp_full_match(ordered[2], '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                THEN try_strptime(ordered[1] || ' ' || ordered[2], '%d/%m/%Y %H:%M:%S')
           END AS reading_ts,
           CASE WHEN n_fields <> 9 THEN 'field_count'
                WHEN reading_ts IS NULL THEN 'timestamp'
                WHEN NOT list_bool_and(list_transform(ordered[3:], lambda f:
                    f IN ('?', 'NaN', '')
                    OR regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
                )) THEN 'number'
           END AS reason
    FROM data_lines
),
rejected AS (
    SELECT file_id, line_no, reason FROM judged_lines WHERE reason IS NOT NULL
    UNION
    SELECT file_id, 1, 'header' FROM meter_file_lines ANTI JOIN headers USING (file_id)
),
loaded AS (
    SELECT file_id, meter_id, reading_ts,
           v[1] AS global_active_power, v[2] AS global_reactive_power, v[3] AS voltage,
           v[4] AS global_intensity,
           v[5] AS sub_metering_1, v[6] AS sub_metering_2, v[7] AS sub_metering_3
    FROM (
        SELECT *, list_transform(ordered[3:], lambda f: try_cast(nullif(f, 'NaN') AS DOUBLE)) AS v
        FROM judged_lines ANTI JOIN rejected USING (file_id)
    )
)
