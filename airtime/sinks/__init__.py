"""Writers for topics and keyed tables."""
