"""DataFrame transformations for parsing, reporting, auditing and matching."""
