"""Output writers. Output is published atomically, and existing output is never deleted."""
