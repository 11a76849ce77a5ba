"""Structured Streaming jobs that incrementally update tables as files arrive.

Data can arrive arbitrarily late, so no job uses a watermark or drops late rows. Job state is
persisted to storage, never held in executor memory.
"""
