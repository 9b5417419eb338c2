"""NumPy and Arrow routines for a single bounded batch. Spark handles partitioning and shuffles."""
