"""Column expressions.  Everything here is a native Spark expression, so it
stays inside whole-stage code generation and never leaves the JVM."""
