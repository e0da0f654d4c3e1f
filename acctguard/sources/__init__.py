"""Readers and writers for the account tables."""
