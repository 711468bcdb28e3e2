"""Column expressions shared by the operators; all are native Spark expressions."""
