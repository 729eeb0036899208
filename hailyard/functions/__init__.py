"""Column expressions and SQL fragments. All of them run inside the JVM."""
