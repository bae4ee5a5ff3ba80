"""Structured Streaming jobs. Each checkpoints its progress and state and can be restarted.

No job sets a watermark, so late messages are never dropped.
"""
