"""Column expressions shared by the operators: de-identification, text and time helpers."""
