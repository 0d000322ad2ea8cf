"""Community detection on the friendship graph."""
