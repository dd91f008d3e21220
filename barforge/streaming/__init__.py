"""Structured Streaming jobs that keep candles, bars, the archive and features current."""
