"""Apply a change log of create, update and delete requests to tracker tables.

The result is equivalent to applying the requests in ``seq`` order, but needs no sequential replay:
:mod:`verdicts` resolves each request's outcome from the state of its entity key, and :mod:`merge` aggregates
the applied requests into one net change per row.
"""
