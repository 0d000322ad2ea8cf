"""Graph traversal: connected components, shortest paths, influence and label propagation."""
