"""Readers and writers for Parquet and CSV inputs, file directories, named tables and stores."""
