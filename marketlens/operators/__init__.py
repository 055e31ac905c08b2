"""Reusable analytic operators over any DataFrame."""
