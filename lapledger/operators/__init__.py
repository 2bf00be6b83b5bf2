"""DataFrame transformations. All are lazy, except for a few size checks.

Missing numeric values must be null, as returned by ``lapledger.sources``. String comparisons are
always exact, and duplicate rows are counted unless a docstring says otherwise.
"""
