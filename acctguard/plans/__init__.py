"""Batch jobs and the query functions that run them over a folder of tables."""
