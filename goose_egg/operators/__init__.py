"""DataFrame-to-DataFrame transformations. None of them reads or writes a stored table."""
