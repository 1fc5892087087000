"""DataFrame-to-DataFrame transformations.

Most are lazy and only extend the query plan. Multi-pass operators, such as regions and ranks, run
eagerly and materialize intermediate results in the shared scratch directory.
"""
