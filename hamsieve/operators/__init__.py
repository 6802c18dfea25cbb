"""Operators that take and return DataFrames and define no storage locations of their own."""
