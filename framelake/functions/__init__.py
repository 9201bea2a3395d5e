"""Column expressions and the Avro schema model."""
