"""Graph structure analysis: degrees, triangles, cliques, k-cores and the k-truss."""
