"""Jobs that modify a warehouse. Each is idempotent and safe to rerun or restart after an interruption.

A function that takes a `Draft` is a single step, and its caller decides what is published with it. A function
that takes a `Warehouse` publishes its own changes.
"""
