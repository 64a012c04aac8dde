"""Silver layer: typed, deduplicated rows, each either valid or rejected with a reason."""
