WITH monthly AS (
    SELECT region, carrier, ship_month, count(*) AS size, count(*) FILTER (is_failed) AS failures,
        size >= 15 AS rated,
        rated AND failures * sum(size) OVER whole_month > size * sum(failures) OVER whole_month
            AS bad
    FROM outcomes
    WHERE ship_month IS NOT NULL
    GROUP BY region, carrier, ship_month
    WINDOW whole_month AS (PARTITION BY ship_month)
), islands AS (
    SELECT *, ship_month - to_months(
        row_number() OVER (PARTITION BY region, carrier, bad ORDER BY ship_month)::INTEGER
    ) AS island
    FROM monthly
), runs AS (
    SELECT *, count(*) FILTER (bad) OVER (PARTITION BY region, carrier, bad, island) AS run_length
    FROM islands
)
SELECT region, carrier, count(*)::INTEGER AS active_months,
    sum(rated::INTEGER)::INTEGER AS rated_months, sum(bad::INTEGER)::INTEGER AS bad_months,
    max(run_length)::INTEGER AS longest_run,
    first(ship_month ORDER BY run_length DESC, ship_month) FILTER (bad) AS run_start
FROM runs
GROUP BY region, carrier
