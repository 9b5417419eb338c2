"""DataFrame transformations that can be used alone or chained with ``transform``."""
