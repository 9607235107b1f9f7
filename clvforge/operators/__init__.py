"""DataFrame-to-DataFrame jobs over the raw and cleaned tables."""
