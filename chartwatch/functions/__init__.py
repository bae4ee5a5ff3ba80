"""Built-in column expressions that work on tables and streams alike.

Each function takes column names, or any other SQL expressions, as text and returns a ``Column``.
"""
