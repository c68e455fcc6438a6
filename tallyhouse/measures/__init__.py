"""Core order, customer and product measures used by downstream modules."""
