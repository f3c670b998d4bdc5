WITH days AS (
    SELECT token_mint, block_timestamp::DATE AS trade_date,
        count(*) FILTER (buy) AS buys, count(*) FILTER (NOT buy) AS sells,
        count(DISTINCT trader) AS traders, count(DISTINCT market) AS markets,
        sum(volume_usd) AS volume_usd, -sum(cash_change) AS net_inflow_usd,
        sum(volume_usd)::DOUBLE / sum(token_amount)::DOUBLE AS vwap_usd
    FROM {timed_trades}
    WHERE volume_usd > 0
    GROUP BY ALL
)
SELECT today.*, today.vwap_usd / yesterday.vwap_usd AS price_ratio
FROM days today
LEFT JOIN days yesterday
    ON yesterday.token_mint = today.token_mint AND yesterday.trade_date = today.trade_date - 1
