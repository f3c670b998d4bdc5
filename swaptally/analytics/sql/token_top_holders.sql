SELECT token_mint, (row_number() OVER ranking)::INTEGER AS holder_rank, trader, net_tokens,
    count(*) OVER token AS holders,
    net_tokens::DOUBLE / (sum(net_tokens) OVER token)::DOUBLE AS holding_share,
    (sum(net_tokens) OVER ranking)::DOUBLE / (sum(net_tokens) OVER token)::DOUBLE
        AS cumulative_share
FROM {trader_pnl}
WHERE trader <> '' AND net_tokens > 0
WINDOW token AS (PARTITION BY token_mint),
    ranking AS (PARTITION BY token_mint ORDER BY net_tokens DESC, trader)
QUALIFY holder_rank <= 10
