"""Composed jobs: collection runs, history merges, dimension refreshes and the warehouse."""
