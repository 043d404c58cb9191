"""Storage for results: published tables, checkpoints, keyed tables and scratch space."""
