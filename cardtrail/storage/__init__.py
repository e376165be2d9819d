"""Storage for results: scratch tables scoped to one run, and tables persisted across runs."""
