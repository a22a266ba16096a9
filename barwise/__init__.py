"""Spark jobs over intraday quote bars: ingest, decode, store and analyze."""
