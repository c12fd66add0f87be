"""The runnable jobs by name, as the tests use them."""

from cuadra.plans.catalog import JOBS

__all__ = ["JOBS"]
