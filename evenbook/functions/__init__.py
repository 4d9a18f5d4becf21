"""Column expressions for card numbers, amounts, timestamps and identifiers. All run in the JVM."""
