"""Jobs: each function takes a session and a folder of Parquet tables and
returns its result as a DataFrame."""
