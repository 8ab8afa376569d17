"""Column expressions. Arguments are column names or SQL expressions."""
