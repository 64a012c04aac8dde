"""Column expressions for timestamps, money, text, product codes and JSON. All of them run in the JVM."""
