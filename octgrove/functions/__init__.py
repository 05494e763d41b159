"""Column expressions for cell keys, coordinates, distances and timestamps.

Column arguments are SQL strings, so they accept either a column name or an expression.
"""
