"""Storage layer for job output: batches of Parquet files and a commit log of completed batches."""
