"""Reports on activity, the catalog, sellers and buyers."""
