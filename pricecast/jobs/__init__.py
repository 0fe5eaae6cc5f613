"""Batch ETL jobs. Each takes its inputs and destinations as arguments."""
