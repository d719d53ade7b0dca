"""Column expressions shared by the jobs; all run inside the JVM except the
sparse-vector builder, which is an Arrow-batched Python UDF."""
