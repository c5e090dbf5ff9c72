"""Domain-agnostic DataFrame operators, parameterised by column name.

All operators assume skewed data, where a single key can hold a large share of the rows.
"""
