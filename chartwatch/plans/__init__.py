"""End-to-end batch jobs: their inputs, transformations and outputs."""
