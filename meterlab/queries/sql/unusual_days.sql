WITH $powers
SELECT this.meter_id, this.day, this.avg_kw, avg(past.avg_kw) AS baseline_kw,
       CASE WHEN stddev_samp(past.avg_kw) >= 1e-9
            THEN (this.avg_kw - baseline_kw) / stddev_samp(past.avg_kw) END AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_unusual
FROM full_days AS this
JOIN full_days AS past ON past.meter_id = this.meter_id AND this.day - past.day BETWEEN 1 AND 28
GROUP BY this.meter_id, this.day, this.avg_kw
HAVING count(*) >= 7
