"""Writers for count tables, reports and quarantined lines."""
