"""Models fitted to the stored price data."""
