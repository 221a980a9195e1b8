"""Batch ETL jobs that load uploads and raw feeds into the warehouse and export to a database."""
