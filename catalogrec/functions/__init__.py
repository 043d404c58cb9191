"""Column expressions. All run in the JVM, except for Unicode normalisation."""
