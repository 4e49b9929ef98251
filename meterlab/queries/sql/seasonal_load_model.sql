WITH $powers,
days AS (
    SELECT meter_id, avg_kw AS y, cos(2 * pi() * (dayofyear(day) - 15) / 365.25) AS w,
           (isodow(day) >= 6)::INT AS e
    FROM full_days
),
fits AS (
    SELECT meter_id, count(*) AS n_days,
           regr_sxx(y, w) + 1 AS ww, regr_sxx(y, e) + 1 AS ee, regr_sxy(w, e) AS we,
           (ee * regr_sxy(y, w) - we * regr_sxy(y, e)) / (ww * ee - we * we) AS winter_kw,
           (regr_sxy(y, e) - we * winter_kw) / ee AS weekend_kw,
           avg(y) - winter_kw * avg(w) - weekend_kw * avg(e) AS base_kw
    FROM days
    GROUP BY meter_id
    HAVING count(*) >= 7 AND min(e) < max(e)
)
SELECT meter_id, n_days, base_kw, winter_kw, weekend_kw,
       sqrt(avg((y - base_kw - winter_kw * w - weekend_kw * e) ** 2)) AS rmse_kw
FROM fits JOIN days USING (meter_id)
GROUP BY ALL
