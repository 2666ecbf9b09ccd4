"""Column expression helpers. Each returns a native Spark expression that is evaluated in the JVM."""
