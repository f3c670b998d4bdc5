-- Staged trades with their place in trade order; trades that tie share it.
SELECT *, other_mint AS token_mint,
    dense_rank() OVER (
        ORDER BY block_timestamp NULLS FIRST, ts_nanos NULLS FIRST, slot NULLS FIRST,
            transaction_index NULLS FIRST, instruction_index NULLS FIRST
    ) AS place
FROM {staged_trades}
