"""Writers for files, catalog tables, databases and tables that are updated in place."""
