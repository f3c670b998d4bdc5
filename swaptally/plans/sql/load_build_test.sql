SELECT model, row_count, count(*) AS tests, count(*) FILTER (failures > 0) AS failed_tests,
    sum(failures)::BIGINT AS failures
FROM {model_test_failures of csv_trade_load}
JOIN {build_all_models of csv_trade_load} USING (model)
GROUP BY ALL
