"""Readers and writers: report files, Parquet inputs, stored tables and the master CSV."""
