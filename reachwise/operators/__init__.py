"""DataFrame transformations parameterized by columns and grouping keys."""
