"""Tests for the library. All customers, orders and other rows that they build are synthetic."""
