-- Rounding to eight decimals first puts exact halves back on the half.
SELECT carrier,
    round_even((100 * avg(lead_time_days))::DECIMAL(20, 8), 0) / 100 AS avg_lead_time_days,
    round_even((100 * stddev_samp(lead_time_days))::DECIMAL(20, 8), 0) / 100
        AS stdev_lead_time_days,
    count(lead_time_days) AS n_deliveries
FROM lead_times
GROUP BY carrier
