"""Readers: relational tables, CSV, GeoJSON, SQLite and JDBC sources, and keyed message logs (Kafka or Parquet topic folders)."""
