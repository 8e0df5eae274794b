"""Batch jobs that load raw data into the staging tables and then into the star schema."""
