"""Column expressions shared by the jobs: hashing, tokenising and statistics."""
