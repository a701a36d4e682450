"""Writers for tables and explicitly named files."""
