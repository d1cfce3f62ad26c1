"""Readers of the input tables and of provider files, and writers of archives."""
