"""Reading and writing finance tables: Parquet tables, CSV feeds and lookups."""
