"""The batch queries, one module per area; each query function takes DataFrames and
returns a lazy DataFrame, and each module keeps the DuckDB reference SQL its tests use."""
