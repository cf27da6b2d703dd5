"""Column expressions shared by the jobs: time, numbers, text, rules and message formats."""
