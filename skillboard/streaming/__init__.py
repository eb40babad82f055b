"""Structured Streaming jobs whose results are independent of arrival order and batch boundaries.

Late data is always accepted, so none of the jobs uses a watermark.
"""
