"""File system utilities and intermediate tables on shared cluster storage."""
