"""Multi-step plans: the table bundle, warehouse ingest and refresh, the
report, and lineage checkpoints."""
