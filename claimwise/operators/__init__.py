"""Reusable relational building blocks, independent of claims.

* ``folds``      - the state after many keyed deliveries, in one pass
* ``changes``    - MERGE / UPDATE / DELETE as pure DataFrame functions
* ``sequential`` - the per-key fold for the daily purges no closed form expresses
* ``graph``      - connected components by label propagation
* ``similarity`` - pairs of strings within a small edit distance
"""
