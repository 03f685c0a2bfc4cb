"""Column expressions shared by the operators. All are built-in Spark functions that run in the JVM."""
