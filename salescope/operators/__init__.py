"""DataFrame-to-DataFrame operators for purchases, catalog and signals."""
