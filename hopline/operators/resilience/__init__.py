"""Network resilience under node removal."""
