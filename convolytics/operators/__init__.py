"""DataFrame operators: each takes DataFrames and returns a DataFrame, without reading or writing files."""
