"""DataFrame-to-DataFrame operators for the three monitors."""
