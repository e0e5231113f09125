"""Reports on billed usage: costs, cost attribution and the impact of billing corrections."""
