"""Column expressions shared by the jobs: category matching, exact rates, bands, CSV text."""
