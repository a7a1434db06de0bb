"""Structured Streaming jobs that keep the raw table, current values, hourly and accuracy marts,
the revision log and fetch-gap report up to date as files arrive.

Sources are file streams (Parquet) read with an explicit schema. Each sink is
idempotent per micro-batch, so a batch replayed after a failure changes
nothing, and progress lives in a checkpoint below the shared folder.
"""
