"""Readers of the delivered tables and files, and writers of stage outputs."""
