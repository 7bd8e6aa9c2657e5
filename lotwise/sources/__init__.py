"""I/O layer: declared schemas, input tables, published outputs and the auction store."""
