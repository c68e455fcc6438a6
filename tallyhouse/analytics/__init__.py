"""Analytics beyond the dashboard: revenue, customers, products, baskets and fulfilment."""
