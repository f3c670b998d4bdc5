SELECT column_name, 9 AS decimal_places, min(amount) AS smallest, max(amount) AS largest,
    sum(amount) AS control_total,
    count(*) FILTER (right(amount::VARCHAR, 1) <> '0') AS ninth_place_rows
FROM (
    UNPIVOT (SELECT amount_in, amount_out, anchor_amount, token_amount FROM {staged_trades})
    ON COLUMNS(*) INTO NAME column_name VALUE amount
)
GROUP BY ALL
