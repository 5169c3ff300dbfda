"""Composed builds: silver, gold, the daily refresh and incremental upkeep."""
