"""Spark jobs for fleet invoice extracts and vehicle master loads.

The package turns the nightly invoice extract (validate staged invoices,
sum their accounting lines into cost buckets, encode amounts for a
fixed-format consumer, advance a per-invoice status ledger) and the
vehicle load (parse fixed-width records, replace master rows by key,
write the in/de-fleet change feed, batch and deduplicate) into
DataFrame functions that Spark plans and distributes.

Subpackages:

* ``sources``   - declared-schema table reads, file ingest, staging and snapshots
* ``functions`` - Column-level helpers (overpunch codec, text widths, dates)
* ``operators`` - table-level operators, one per business rule
* ``plans``     - whole runs built from the operators (extract, load, replays)
* ``streaming`` - Structured Streaming versions of the registration and load
* ``jobs``      - ``(spark, folder)`` entry points that read the tables and
  choose run parameters, one per published query
"""

__all__ = ["session"]
