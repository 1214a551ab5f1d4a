"""Column expressions: time, rounding and the JSON message format. All of them run in the JVM."""
