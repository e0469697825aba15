"""DataFrame-to-DataFrame transformations, independent of any storage location."""
