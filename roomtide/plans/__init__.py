"""Read-only analytics queries, implemented as DataFrame transformations."""
