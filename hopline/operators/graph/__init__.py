"""Undirected graph metrics: degrees, ranks, components, distances and centrality."""
