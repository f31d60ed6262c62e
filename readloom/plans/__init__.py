"""Batch jobs that chain operators and write results, reports and progress records."""
