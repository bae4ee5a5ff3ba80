"""The classifier and the NumPy routines that Spark tasks run on their partitions."""
