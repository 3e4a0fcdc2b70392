"""Storage layer: scratch space, published outputs, incremental tables and report files."""
