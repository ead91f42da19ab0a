"""Column expressions shared by the operators: dates, scoring rules, text formatting and JSON."""
