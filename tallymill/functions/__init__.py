"""Column expressions for dates, numbers and text. All of them run inside the JVM."""
