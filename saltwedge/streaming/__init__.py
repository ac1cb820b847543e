"""Structured Streaming jobs that keep stored tables up to date.

Laboratory data can arrive years late, so no job uses a watermark or drops rows. Every micro-batch is committed
atomically and is idempotent, so a restart neither loses nor duplicates rows.
"""
