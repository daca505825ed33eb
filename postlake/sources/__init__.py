"""Sources and sinks: tables, raw CSV zone, Parquet publication, catalog, warehouse."""
