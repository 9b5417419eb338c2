"""Batch job entry points that take directory paths and are run by a scheduler."""
