"""Reports on churn, revenue and retention. Each is a function from DataFrames to a DataFrame."""
