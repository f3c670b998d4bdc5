"""Reports on markets, tokens and traders, derived from the staged trades."""
