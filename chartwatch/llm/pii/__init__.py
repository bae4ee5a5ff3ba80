"""PII detection and redaction using only native Spark expressions.

Regex patterns generate possibly overlapping `candidates`, gradient-boosted trees (`boosting`) score
them on format and context, and the `detector` keeps those above a calibrated threshold. Detection
runs no Python on the executors and requires no shuffle.
"""
