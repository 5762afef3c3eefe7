"""Reusable DataFrame operators of the star-schema jobs."""
