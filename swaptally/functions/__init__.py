"""Column expressions for exact decimals, timezone-naive timestamps, anchors and trades."""
