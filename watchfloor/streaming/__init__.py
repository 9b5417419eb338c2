"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, where it also stores its checkpoint.
Restarting with the same directory resumes from that checkpoint without data loss or duplicates.
"""
