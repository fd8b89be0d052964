"""Reports on feeds, scheduled runs, table snapshots and the catalog."""
