WITH readings AS (FROM power_readings), $clean
SELECT meter_id, count(unmetered_wh) AS n, avg(unmetered_wh) AS mean,
       stddev_samp(unmetered_wh) AS std, min(unmetered_wh) AS min,
       quantile_cont(unmetered_wh, 0.25) AS p25, quantile_cont(unmetered_wh, 0.5) AS p50,
       quantile_cont(unmetered_wh, 0.75) AS p75, max(unmetered_wh) AS max
FROM clean
GROUP BY meter_id
