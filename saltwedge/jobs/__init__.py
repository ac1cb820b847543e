"""End-to-end jobs. Each reads its input, publishes its tables in a single commit, and is safe to rerun."""
