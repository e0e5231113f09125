"""Storage layer: lake layout, manifests, stored tables and working directories."""
