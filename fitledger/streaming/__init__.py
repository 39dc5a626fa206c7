"""Incremental, restartable versions of the per-user and per-day counters."""
