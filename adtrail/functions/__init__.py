"""Column functions for the wire format, times and ids."""
