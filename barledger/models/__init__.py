"""Global and per-series models, all trained without look-ahead bias."""
