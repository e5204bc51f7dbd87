"""Naive single-machine reference implementations of the jobs that cannot be expressed in SQL."""
