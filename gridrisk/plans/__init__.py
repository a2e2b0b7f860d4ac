"""Batch jobs that transform the two source feeds into the scored warehouse models."""
