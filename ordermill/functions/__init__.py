"""Column-level functions: parsing and JSON helpers, all JVM-side expressions."""
