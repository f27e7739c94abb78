"""Reusable DataFrame operators.

Every operator takes and returns lazy DataFrames. Group-wise "pick one row" operators are written as
aggregations over structs (map-side partial aggregation), so a key holding a third of all rows is
combined inside each task instead of being sorted in a single one.
"""
