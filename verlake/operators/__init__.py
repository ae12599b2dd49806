"""DataFrame-to-DataFrame building blocks: per-key primitives, typing, merges,
change detection, history analytics and reports."""
