"""DataFrame -> DataFrame operators of a dimensional warehouse."""
