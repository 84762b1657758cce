"""Workflows that change a stored warehouse: acquire, load, build, test and report."""
