WITH described AS (
    SELECT *, isodow(ship_date)::INTEGER AS ship_weekday,
        (promised_delivery_date - ship_date)::INTEGER AS promised_days
    FROM outcomes
), patterns AS (
    SELECT region, carrier, ship_weekday, promised_days, band_start,
        count(*) AS total_deliveries, count(*) FILTER (is_failed) AS failures,
        5 - bit_count(grouping(region, carrier, ship_weekday, promised_days, band_start)) AS fixed,
        failures::HUGEINT * (SELECT count(*) FROM outcomes) AS observed,
        total_deliveries::HUGEINT * (SELECT count(*) FROM outcomes WHERE is_failed) AS expected
    FROM described
    GROUP BY CUBE (region, carrier, ship_weekday, promised_days, band_start)
)
SELECT * EXCLUDE (fixed, observed, expected), observed / expected AS lift
FROM patterns
WHERE fixed BETWEEN 1 AND 3
    AND fixed = list_count([region, carrier])
        + list_count([ship_weekday, promised_days, band_start])
    AND total_deliveries >= 15 AND expected > 0 AND 2 * observed >= 3 * expected
