"""Utilization and waste reports for clusters, SQL warehouses and job runs."""
