"""Storage layer: the Raw zone, published tables and the shared work directory."""
