WITH raw AS (
    SELECT translate(dex, '"', '') AS dex, count(*) AS raw_rows,
        count(*) FILTER (least(amount_in, amount_out) <= 0) AS bad_amount
    FROM trades
    GROUP BY ALL
)
SELECT dex, raw_rows, bad_amount,
    raw_rows - bad_amount - count(anchor_mint) AS no_anchor,
    count(anchor_mint) - count(trade_direction) AS two_anchors,
    count(*) FILTER (trade_direction = 'buy') AS buys,
    count(*) FILTER (trade_direction = 'sell') AS sells,
    count(anchor_mint) - count(block_timestamp) AS untimed
FROM raw LEFT JOIN {staged_trades} USING (dex)
GROUP BY dex, raw_rows, bad_amount
