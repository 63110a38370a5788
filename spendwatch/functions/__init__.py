"""Column expressions: masking, timestamp parsing, names, JSON type checks."""
