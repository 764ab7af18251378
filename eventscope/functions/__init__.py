"""Column expressions shared by the jobs: time arithmetic, roles, code lists."""
