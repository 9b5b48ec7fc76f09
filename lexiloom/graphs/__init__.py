"""Graph algorithms on edge DataFrames with ``src`` and ``dst`` columns.

Iterative algorithms checkpoint their state after every iteration, so a lost executor costs at most one iteration.
"""
