"""Batch job definitions: the tables to compute, their execution order and their output locations."""
