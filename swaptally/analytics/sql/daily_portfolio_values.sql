WITH used AS (
    SELECT *, block_timestamp::DATE AS day FROM {timed_trades} WHERE token_mint <> ''
), marks AS (
    SELECT token_mint, day,
        coalesce(sum(volume_usd), 0)::DOUBLE / sum(token_amount)::DOUBLE AS mark
    FROM used
    GROUP BY ALL
), balances AS (
    SELECT trader, trade_date, token_mint, sum(token_change) AS balance, sum(cash_change) AS cash
    FROM (SELECT DISTINCT trader, day AS trade_date FROM used) JOIN used USING (trader)
    WHERE day <= trade_date
    GROUP BY ALL
)
SELECT trader, trade_date, count(*) FILTER (balance > 0) AS tokens_held,
    coalesce(sum(balance::DOUBLE * mark) FILTER (balance > 0), 0) AS holdings_usd,
    sum(cash) AS cash_flow_usd
FROM balances ASOF JOIN marks ON marks.token_mint = balances.token_mint AND trade_date >= day
GROUP BY ALL
