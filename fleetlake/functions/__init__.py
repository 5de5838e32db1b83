"""Column expressions for timestamps, file names, JSON records, geospatial calculations and row-selection aggregates.

Each function takes and returns Spark SQL expression strings. This lets DataFrame code and SQL share one definition,
and sends a long expression to the JVM in a single call rather than one call per operator.
"""
