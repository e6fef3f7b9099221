"""Reports on the cataloged models: structure, memory usage, relationships and reuse."""
