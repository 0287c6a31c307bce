"""Column expressions shared by the jobs: token rules, ratings, dates, keys."""
