SELECT request_id, coalesce(buys, 0) AS buys, coalesce(sells, 0) AS sells,
    if(stats.trader IS NULL, 0, volume_sol) AS "volumeSol",
    if(stats.trader IS NULL, 0, volume_usd) AS "volumeUsd"
FROM api_requests asked LEFT JOIN {trader_stats} stats ON stats.trader = asked.trader
WHERE endpoint = 'trader_stats'
