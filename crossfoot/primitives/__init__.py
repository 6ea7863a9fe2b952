"""Skew-safe joins, cumulative aggregates and graph algorithms that stay balanced when one key has a third of all rows.

These primitives are independent of the business schemas. Operators use them wherever a regular join or window
would process an entire group in a single task.
"""
