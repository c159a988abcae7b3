"""Batch jobs that write output directories or incrementally update stored tables."""
