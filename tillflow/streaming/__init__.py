"""Structured Streaming jobs. Each takes message streams and returns a started query.

Messages can arrive out of order and weeks late, so no job sets a watermark that would drop them.
Results are independent of micro-batch boundaries and query restarts.
"""
