"""Reusable query patterns that keep tasks balanced under data skew.

* ``joins``: skew-aware equi-joins, top-n per group and unions by name.
* ``ordered``: running aggregates per key, with hot keys split into slices.
* ``ranges``: joins and totals over time ranges.
* ``graphs``: connected components and PageRank.
* ``search``: binary search in a small sorted table of bounded size.
* ``folds``: the three small sequential Arrow passes in which each row depends on the previous row's outcome.
* ``concurrency``: running independent Spark actions concurrently.
"""
