"""Reusable DataFrame transformations for warehouse loads, independent of the retail domain."""
