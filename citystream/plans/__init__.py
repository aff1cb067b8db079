"""Jobs wired from tables: one function per batch job, and DuckDB statements of expected rows."""
