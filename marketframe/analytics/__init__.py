"""Per-symbol, market-wide and cross-symbol analytics on the fact table."""
