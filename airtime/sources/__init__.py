"""Readers for topics and stored tables."""
