"""Datasets for the sales dashboard, computed from the warehouse tables."""
