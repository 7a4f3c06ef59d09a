"""Writers for reports and for the tables that jobs persist between runs."""
