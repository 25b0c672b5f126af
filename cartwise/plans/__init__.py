"""Whole jobs: read a folder of tables, run operators, write results."""
