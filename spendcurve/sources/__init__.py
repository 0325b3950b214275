"""Readers, writers and the shared workspace directory for intermediate results."""
