"""Test helpers: edge-case data, single-machine reference implementations of the jobs, and result comparison."""
