"""Feed readers and writers: Parquet feeds and tables, CSV and tab-separated text."""
