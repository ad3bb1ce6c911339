"""Reports and extracts. Each takes a SparkSession and the input data directory."""
