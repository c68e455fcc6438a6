"""Predictive models. Each trains up to a cutoff and returns predictions alongside later actuals."""
