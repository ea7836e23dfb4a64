"""Column expressions shared by the jobs: money, dates, seeded draws."""
