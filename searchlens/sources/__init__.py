"""I/O layer: schema definitions, table storage, reports, scratch space and the model endpoint."""
