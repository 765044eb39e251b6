"""Writers: CSV staging folders and the catalog star tables."""
