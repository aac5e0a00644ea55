"""DataFrame transformations that implement the address repair rules."""
