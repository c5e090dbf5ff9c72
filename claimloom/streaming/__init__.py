"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Claims can arrive months after their consultation and must still count, so no job has a watermark.
"""
