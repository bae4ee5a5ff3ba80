"""Deterministic data-parallel training, independent of row order and cluster configuration."""
