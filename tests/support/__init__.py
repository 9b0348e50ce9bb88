"""Test helpers: small datasets, row comparison, and pure-Python reference implementations of the jobs."""
