"""Extract readers: Parquet extract tables, landed CSV files bound by header
name, and listings of a landing folder."""
