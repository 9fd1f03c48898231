"""DataFrame transformations that take no paths and can be chained with ``DataFrame.transform``."""
