"""Structured Streaming versions of the batch jobs.

No stream uses a watermark, because late rows must never be dropped. Stream state, such as held lines or the
current version of each order, is stored in warehouse tables that can be queried directly.
"""
