"""Column expressions. All except those in ``udfs`` run natively in the JVM."""
