"""Jobs that incrementally update stored tables from new batches."""
