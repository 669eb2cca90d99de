"""The retail data model, built on the operators: eight feeds, three dimensions and five fact tables.

This package never writes to a warehouse. Functions that depend on other tables take `tables`, a mapping from table
name to DataFrame, which can be a persisted warehouse or tables derived on demand.
"""
