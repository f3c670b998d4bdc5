WITH swaps AS (
    SELECT market, slot, transaction_index, instruction_index, trader,
        trade_direction = 'buy' AS buy, coalesce(max(volume_usd), 0) AS volume
    FROM {staged_trades}
    WHERE trade_direction IS NOT NULL AND market <> '' AND trader <> ''
    GROUP BY ALL
), placed AS (
    SELECT *, min(transaction_index) FILTER (buy) OVER own AS front_index,
        max(transaction_index) FILTER (NOT buy) OVER own AS back_index
    FROM swaps
    WINDOW own AS (PARTITION BY market, slot, trader)
), attackers AS (
    SELECT market, slot, trader, front_index, back_index,
        sum(volume) FILTER (NOT buy AND transaction_index = back_index)
            - sum(volume) FILTER (buy AND transaction_index = front_index) AS profit_usd
    FROM placed
    GROUP BY ALL
)
SELECT market, slot, attackers.trader, front_index, back_index,
    count(DISTINCT swaps.trader) AS victims, sum(volume) AS victim_volume_usd, profit_usd
FROM attackers JOIN swaps USING (market, slot)
WHERE buy AND swaps.trader <> attackers.trader
    AND transaction_index > front_index AND transaction_index < back_index
GROUP BY ALL
