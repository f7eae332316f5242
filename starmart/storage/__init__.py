"""Storage layer for the warehouse and the Parquet tables written by jobs."""
