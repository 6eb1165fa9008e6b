"""Distributed linear algebra on matrices partitioned into tiles of bounded size.

Spark partitions, joins and reduces the tiles; NumPy does the arithmetic on each tile or tile pair.
"""
