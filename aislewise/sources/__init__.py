"""Read input tables with explicit schemas and write job outputs."""
