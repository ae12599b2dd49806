"""The pipelines (lake, warehouse, direct, push triggers) and how their tables are published."""
