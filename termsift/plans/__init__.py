"""Complete jobs. Each takes a SparkSession and the folder that holds the input
tables (one parquet file or folder per table) and returns a DataFrame."""
