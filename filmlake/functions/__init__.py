"""Column functions: parsing of log and document text, display labels."""
