"""Structured Streaming jobs that incrementally update stored tables.

Records may arrive arbitrarily late, so no watermark could bound a state store. State is kept in the
stored tables instead: each micro-batch is aggregated and merged into them in one commit.
"""
