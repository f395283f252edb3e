"""Column expressions shared by loaders and queries."""
