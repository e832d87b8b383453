"""Column expressions shared by the operators: exact rounding, labels, lists."""
