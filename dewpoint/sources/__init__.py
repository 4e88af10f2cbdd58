"""Data access for tables, message channels, the device type dimension and scratch space."""
