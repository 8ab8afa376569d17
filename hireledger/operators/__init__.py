"""DataFrame transformations that do not modify any table."""
