"""Build Spark SQL expression strings for parsing and normalising values. All expressions run in the JVM."""
