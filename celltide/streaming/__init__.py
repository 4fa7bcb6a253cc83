"""Structured Streaming jobs. None uses a watermark, because late data is always accepted."""
