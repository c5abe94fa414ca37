"""DataFrame transformations. None of them reads from or writes to user-supplied paths."""
