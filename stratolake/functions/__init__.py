"""Column functions: calendar attributes, time parsing and object names."""
