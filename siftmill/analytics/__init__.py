"""Sales, customer, product and session analysis over the typed clean tables."""
