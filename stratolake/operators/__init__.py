"""DataFrame-to-DataFrame operators of the lake and the warehouse."""
