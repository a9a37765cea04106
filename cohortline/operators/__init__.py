"""Generic DataFrame operators, independent of the clinical domain.

All are designed for skewed data, where a single key may hold a large share of the rows.
"""
