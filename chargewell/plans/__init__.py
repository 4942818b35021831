"""Pipelines of the warehouse: dimensions and facts, occupancy, analytical
views, energy shares, road coverage and data-quality checks."""
