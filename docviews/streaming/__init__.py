"""Structured Streaming jobs.

Each job is a micro-batch handler for ``runner.start``. Spark commits progress after a handler
returns, so a batch may be replayed after a restart; every handler here is therefore
idempotent. None uses a watermark, because late messages must not be dropped.
"""
