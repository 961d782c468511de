"""Entry points ``(spark, folder) -> DataFrame``, one per published query.

Each reads the fleet tables of ``folder`` with declared schemas, chooses the
run parameters it needs from the data (see :mod:`fleetledger.jobs.params`) and
applies the operators.  Queries with an exact answer carry a DuckDB SQL
constant next to them, named after what it computes, used by the tests as an
independent statement of the result.
"""
