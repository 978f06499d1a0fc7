"""Table I/O: schemas, source directories, stores and intermediate results."""
