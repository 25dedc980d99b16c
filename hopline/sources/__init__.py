"""Readers and writers for tables, edge lists, CSV folders and the live feed."""
