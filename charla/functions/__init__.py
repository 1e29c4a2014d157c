"""Column expressions shared by the operators: lexicons, text, time, numbers."""
