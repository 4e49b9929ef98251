WITH readings AS (FROM power_readings), $clean,
curves AS (
    SELECT district_id, hour_of_day, is_peak, avg(kw) AS before_kw,
           if(is_peak, greatest(avg(0.06 * coalesce(sub_metering_3, 0)), 0) / 2, 0) AS removed
    FROM clean JOIN meters USING (meter_id)
    WHERE year = 2008 AND kw IS NOT NULL AND district_id IS NOT NULL
    GROUP BY district_id, hour_of_day, is_peak
    QUALIFY count(*) OVER (PARTITION BY district_id) = 24
),
-- A night hour is raised if the moved energy suffices to lift all lower ones to it.
raised AS (
    SELECT *
    FROM (SELECT *, sum(removed) OVER (PARTITION BY district_id) AS moved FROM curves)
    WHERE NOT is_peak
    WINDOW lower_hours AS (PARTITION BY district_id ORDER BY before_kw, hour_of_day)
    QUALIFY before_kw * count(*) OVER lower_hours - sum(before_kw) OVER lower_hours <= moved
),
levels AS (
    SELECT district_id, (max(moved) + sum(before_kw)) / count(*) AS level
    FROM raised
    GROUP BY district_id
)
SELECT district_id, hour_of_day, before_kw,
       if(is_peak, before_kw - removed, greatest(before_kw, level)) AS after_kw
FROM curves JOIN levels USING (district_id)
