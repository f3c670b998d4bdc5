SELECT *, failures = 0 AS passed FROM {model_test_failures of delivered_trades}
