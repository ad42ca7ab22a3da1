"""Column expressions shared by the jobs.  All are built-in Spark SQL functions,
so they run inside the JVM and whole-stage code generation."""
