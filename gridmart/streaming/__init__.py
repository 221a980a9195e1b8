"""Structured Streaming jobs.

Late reports are always accepted, so no job uses a watermark. Each job checkpoints alongside its
output and writes idempotently, so a restart neither loses nor duplicates rows.
"""
