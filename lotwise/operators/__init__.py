"""Business logic, implemented as DataFrame transformations that do not modify stored tables.

* Auction operations: ``calls``, ``catalog``, ``listings``, ``bidding``, ``settlement`` and ``history``.
* Replaying a mixed command log: ``campaign``, built on ``lifetimes`` and ``ladder``.
* Reporting: ``monitoring``, ``traffic``, ``visits``, ``bidders``, ``networks``, ``clearance``, ``bundles``.
* Data quality checks on stored tables: ``audits``.
* Store site selection: ``sales``, ``siting`` and ``markets``.
"""
