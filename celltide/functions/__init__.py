"""Column expressions shared by the operators. All are built-ins; none is a Python UDF."""
