"""Data sources and storage: input files, raw tables, the warehouse and scratch space."""
