"""Structured Streaming jobs that incrementally update tables as raw Parquet files arrive.

No watermarks are used: registers and readings are corrected years later, so late data must be kept.
"""
