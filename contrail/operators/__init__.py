"""Reusable DataFrame operators: cleaning, relational steps, integrity checks
and iterative graph algorithms. Column names are parameters throughout."""
