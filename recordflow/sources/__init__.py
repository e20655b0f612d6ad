"""Readers for record logs, text file snapshots and the bookkeeping tables."""
