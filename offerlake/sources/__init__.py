"""Input readers and output tables."""
