"""Streaming jobs that update tables as files arrive, with exactly-once results across restarts.

Late rows are never dropped: an email stays taken indefinitely, and watermarks only drive state timeouts.
"""
