"""Native column expressions that take and return Spark columns and are evaluated in the JVM."""
