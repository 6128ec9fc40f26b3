"""Column expressions shared by the jobs: day windows, amount parsing, text."""
