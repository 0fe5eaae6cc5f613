"""Structured Streaming jobs. Each stores its checkpoint and tables under one directory."""
