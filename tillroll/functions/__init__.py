"""Column expressions for money, time, text and comparisons. All of them run inside the JVM."""
