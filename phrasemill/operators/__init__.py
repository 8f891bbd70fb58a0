"""Generic DataFrame transformations, independent of the post and review schemas."""
