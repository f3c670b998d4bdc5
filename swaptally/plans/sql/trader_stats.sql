SELECT trader,
    count(*) FILTER (trade_direction = 'buy') AS buys,
    count(*) FILTER (trade_direction = 'sell') AS sells,
    sum(anchor_amount) AS volume_sol,
    sum(volume_usd) AS volume_usd
FROM {staged_trades}
GROUP BY ALL
