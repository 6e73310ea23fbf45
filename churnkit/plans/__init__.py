"""Jobs: multi-step runs that write tables (loads, merges, ingest, labelling,
feature building, training and evaluation)."""
