WITH latest AS (
    SELECT *, spot_price_a_in_b AS a, spot_price_b_in_a AS b, price_in_anchor AS paid
    FROM {sequenced_trades}
    WHERE trade_direction IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market
        ORDER BY place DESC, token_mint DESC, anchor_mint DESC, paid DESC, a DESC, b DESC
    ) = 1
), judged AS (
    SELECT *,
        if(a > 0 AND 2 * a >= paid AND a <= 2 * paid, greatest(a, paid) / least(a, paid), NULL)
            AS a_distance,
        if(b > 0 AND 2 * b >= paid AND b <= 2 * paid, greatest(b, paid) / least(b, paid), NULL)
            AS b_distance,
        CASE round(least(a_distance, b_distance), 14)
            WHEN round(a_distance, 14) THEN 'a_in_b'
            WHEN round(b_distance, 14) THEN 'b_in_a'
            ELSE 'execution'
        END AS price_source
    FROM latest
)
SELECT market, token_mint, anchor_mint, paid AS execution_price,
    CASE price_source WHEN 'a_in_b' THEN a WHEN 'b_in_a' THEN b ELSE paid END AS oriented_price,
    price_source, block_timestamp AS traded_at
FROM judged
