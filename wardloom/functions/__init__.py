"""Native column expressions for batch and streaming queries, evaluated entirely in the JVM."""
