"""Column expressions shared by the reports: local time, text and ratios."""
