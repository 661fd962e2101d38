"""Streaming jobs that update warehouse tables as files arrive and resume from checkpoints.

No job uses a watermark, so late records are processed regardless of age. Spark may redeliver a
micro-batch after a failure, so batch processing is idempotent.
"""
