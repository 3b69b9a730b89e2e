"""Analytics on curated bars. Each takes a DataFrame with one row per bar and writes no tables."""
