"""Column expressions: every function here maps Columns to a Column and runs
inside whole-stage code generation or as a JVM higher-order function."""
