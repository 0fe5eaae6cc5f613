"""Readers and writers: input tables, candle CSV files, topics and stored result tables."""
