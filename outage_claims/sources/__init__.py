"""Schemas, table readers, the versioned table store and file sinks."""
