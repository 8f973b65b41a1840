"""Generic DataFrame operators, independent of the case-management domain."""
