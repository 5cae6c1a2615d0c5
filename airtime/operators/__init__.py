"""DataFrame transformations of the audience, message and keyed-table domains."""
