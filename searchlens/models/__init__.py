"""Machine learning models. Features are built with DataFrame operations, and fitting runs as Spark jobs."""
