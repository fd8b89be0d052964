"""Weather, earthquake and economic analyses on top of Silver."""
