"""Column expressions for scalar features, built from Spark built-ins."""
