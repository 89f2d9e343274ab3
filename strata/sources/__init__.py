"""Sources and sinks: the JSONL archive, Bronze tables, schemaless records,
recorded REST exchanges and JDBC warehouses."""
