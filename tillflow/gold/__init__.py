"""Gold layer: business-level joins and aggregates for orders, finance, products, marketing and operations."""
