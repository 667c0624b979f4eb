"""Sources and wire formats: the span topic, the schema registry, Avro, record samples."""
