"""Batch jobs that read from an input directory and publish tables to an output directory."""
