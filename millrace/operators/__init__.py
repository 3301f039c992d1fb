"""DataFrame steps of the jobs: each takes DataFrames and returns a DataFrame (or a Column)."""
