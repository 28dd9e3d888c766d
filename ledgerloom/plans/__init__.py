"""Driver-based financial planning: project monthly statements from assumptions and scenario parameters."""
