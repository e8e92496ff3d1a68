"""Idempotent batch jobs that take input DataFrames and an output location."""
