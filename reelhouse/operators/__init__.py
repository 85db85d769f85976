"""DataFrame -> DataFrame transformations of every layer."""
