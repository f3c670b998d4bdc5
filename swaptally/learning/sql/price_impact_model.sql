WITH buys AS (
    SELECT dex, (anchor_amount < token_amount) = (total_liquidity_a < total_liquidity_b) AS on_a,
        if(on_a, total_liquidity_a, total_liquidity_b)::DOUBLE AS anchor_reserve,
        if(on_a, total_liquidity_b, total_liquidity_a)::DOUBLE AS token_reserve,
        anchor_amount::DOUBLE / anchor_reserve AS x,
        (anchor_amount::DOUBLE / token_amount::DOUBLE) / (anchor_reserve / token_reserve) - 1 AS y
    FROM {staged_trades}
    WHERE trade_direction = 'buy' AND least(total_liquidity_a, total_liquidity_b) > 0
)
SELECT dex, count(*) AS observations, regr_intercept(y, x) AS base_fee,
    regr_slope(y, x) AS impact, regr_r2(y, x) AS r_squared
FROM buys
WHERE x <= 0.5 AND round(y, 14) BETWEEN -0.5 AND 0.5
GROUP BY dex
HAVING count(*) >= 30 AND max(x) / min(x) > 1 + 1e-14 AND max(y) - min(y) > 1e-14
