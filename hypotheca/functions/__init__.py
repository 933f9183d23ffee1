"""Column expressions shared by the jobs: parsing, rounding, bands and code tables."""
