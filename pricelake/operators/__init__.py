"""DataFrame-to-DataFrame operators of the lake, grouped by layer."""
