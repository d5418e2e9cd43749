"""Generic DataFrame operators used by the retail jobs."""
