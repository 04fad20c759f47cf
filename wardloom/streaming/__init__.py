"""Structured Streaming jobs that keep stored tables up to date from at-least-once feeds.

No job uses a watermark, because messages that arrive days late must still be processed.
"""
