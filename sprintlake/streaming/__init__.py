"""Structured Streaming jobs over the message feed and the request log.

Every ``start_*`` function takes a streaming DataFrame and an output folder, and returns the running query.
Without an ``interval`` it processes the available data and stops; with one, such as ``"30 seconds"``, it keeps
running on that trigger interval. Restarting a job on the same folder resumes it with exactly-once semantics.
"""
