"""Warehouse loads: staging, dimensions, history and facts."""
