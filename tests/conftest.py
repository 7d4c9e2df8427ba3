"""Makes the shared fixtures known to all tests."""

from fixtures import odd, sf0001, sf001, spark

__all__ = ["odd", "sf0001", "sf001", "spark"]
