"""DataFrame-to-DataFrame jobs over a fleet."""
