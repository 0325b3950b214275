"""Test data and simple, unoptimized reference implementations used to verify the jobs."""
