"""Composed jobs: one function of (spark, folder) per published query."""
