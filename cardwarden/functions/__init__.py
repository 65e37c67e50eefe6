"""Column expressions shared by the loaders, rules and reports."""
