"""DataFrame-to-DataFrame transformations. They are independent of storage paths and do not modify session config."""
