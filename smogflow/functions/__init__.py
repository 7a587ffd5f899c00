"""Column expressions: the framed Avro codec, record rendering and value checks."""
