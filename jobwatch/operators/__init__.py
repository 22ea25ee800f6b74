"""DataFrame-to-DataFrame operators of the monitor."""
