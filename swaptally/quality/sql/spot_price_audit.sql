WITH judged AS (
    SELECT market, spot_price_a_in_b AS a, spot_price_b_in_a AS b, price_in_anchor AS paid,
        least(a, b) <= 0 AS missing,
        NOT missing AND coalesce(try(a * b) NOT BETWEEN 0.99 AND 1.01, true) AS skewed,
        NOT (a > 0 AND 2 * a >= paid AND a <= 2 * paid)
            AND NOT (b > 0 AND 2 * b >= paid AND b <= 2 * paid) AS far
    FROM {staged_trades}
    WHERE trade_direction IS NOT NULL
)
SELECT market, count(*) AS trades, count(*) FILTER (missing) AS missing_spot,
    count(*) FILTER (skewed) AS not_reciprocal, count(*) FILTER (far) AS off_price,
    2 * count(*) FILTER (missing OR skewed OR far) > count(*) AS suspect
FROM judged
GROUP BY market
