"""Spark analytics for medicine-supply data: drug shortage notices joined to the
product catalogue, with reports, profiles and data-quality checks.

Every operator is a ``DataFrame -> DataFrame`` function so that Catalyst plans the
whole query; I/O lives in :mod:`scarcity.sources` and the runnable jobs in
:mod:`scarcity.jobs`.
"""

__all__ = ["schemas", "jobs"]
