"""Core analyses, implemented as DataFrame transformations.

Each accepts any DataFrame with the required columns, regardless of its source. Unless documented otherwise,
rows are not deduplicated and string comparisons are exact.
"""
