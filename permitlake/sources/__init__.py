"""Readers of the landed inputs: results-feed responses, document files and Parquet tables."""
