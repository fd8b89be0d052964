"""Multi-step jobs: rebuilds, the quality-gated daily run, merges and repairs."""
