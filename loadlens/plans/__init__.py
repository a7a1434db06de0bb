"""Multi-step jobs: ingest runs, mart builds, incremental merges and the backtest run."""
