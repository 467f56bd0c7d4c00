"""Structured Streaming jobs over the order and delivery feeds.

Sources are folders of Parquet files that grow as data lands; each job keeps
its progress and state in a checkpoint, so it can be stopped after any
batch and restarted without losing or double-counting rows.
"""
