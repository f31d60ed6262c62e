"""Slow, brute-force implementations of the queries in plain Python that share no code with the library.

Each function named after a query takes the tables as lists of rows and returns that query's rows as tuples.
"""
