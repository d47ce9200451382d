"""Writers for the tables of an event study; each returns the path written."""
