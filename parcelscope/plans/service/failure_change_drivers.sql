WITH monthly AS (
    SELECT ship_month, carrier, count(*) / sum(count(*)) OVER (PARTITION BY ship_month) AS weight,
        avg(is_failed::INTEGER) AS rate, (ship_month + INTERVAL 1 MONTH)::DATE AS next_month
    FROM outcomes
    WHERE ship_month IS NOT NULL
    GROUP BY ship_month, carrier
), paired AS (
    SELECT coalesce(later.ship_month, earlier.next_month) AS ship_month,
        coalesce(later.carrier, earlier.carrier) AS carrier,
        coalesce(earlier.weight, 0) AS w0, coalesce(later.weight, 0) AS w1,
        coalesce(earlier.rate, later.rate) AS r0, coalesce(later.rate, earlier.rate) AS r1
    FROM monthly earlier
    FULL JOIN monthly later
        ON later.ship_month = earlier.next_month
        AND later.carrier IS NOT DISTINCT FROM earlier.carrier
)
SELECT ship_month, carrier, (w1 - w0) * (r0 + r1) / 2 AS mix_effect,
    (r1 - r0) * (w0 + w1) / 2 AS rate_effect
FROM paired
WHERE ship_month IN (SELECT ship_month FROM monthly INTERSECT SELECT next_month FROM monthly)
