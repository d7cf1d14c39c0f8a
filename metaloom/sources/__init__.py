"""Readers: Parquet tables with declared schemas, JDBC catalogs and paged REST listings."""
