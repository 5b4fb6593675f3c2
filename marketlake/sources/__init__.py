"""Sources and sinks: landed topics, Kafka, Parquet tables, landed files."""
