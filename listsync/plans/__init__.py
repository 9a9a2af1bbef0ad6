"""Whole runs composed from the operators: exports to a snapshot or through
the service, JSON Lines files and staged copies of the shop tables."""
