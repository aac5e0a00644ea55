"""Column expressions for text, keys, timestamps and addresses. All are evaluated in the JVM."""
