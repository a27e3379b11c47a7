"""Structured Streaming versions of the load jobs.

Results are independent of arrival order, micro-batch boundaries and restarts. This rules out watermarks,
which drop rows based on previously seen data; state is retained indefinitely for every key instead.
"""
