"""Boosted regression trees: training, storage, scoring and evaluation."""
