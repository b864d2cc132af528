"""Batch jobs that combine operators and write output tables."""
