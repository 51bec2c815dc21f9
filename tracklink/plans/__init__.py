"""Complete jobs: each takes a Spark session and the folder of stored tables."""
