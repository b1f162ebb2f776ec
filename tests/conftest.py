"""Fixtures of all tests; they live in ``comparing`` with the row comparison."""

from comparing import odd, sf001, sf0001, spark

__all__ = ["odd", "sf001", "sf0001", "spark"]
