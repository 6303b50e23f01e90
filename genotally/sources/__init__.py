"""Readers for Parquet tables and genomics file formats."""
