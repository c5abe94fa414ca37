WITH quartiles AS (
    SELECT carrier, quantile_disc(lead_time_days, 0.25) AS q1,
        quantile_disc(lead_time_days, 0.75) AS q3
    FROM lead_times
    GROUP BY carrier
    HAVING count(lead_time_days) >= 15
)
SELECT parcel.*, q3 + 3 * (q3 - q1) AS fence_days
FROM lead_times parcel
JOIN quartiles ON quartiles.carrier IS NOT DISTINCT FROM parcel.carrier
WHERE lead_time_days > fence_days
