"""Column expressions used by the operators: text, geometry, CRS, validity, WKT/WKB."""
