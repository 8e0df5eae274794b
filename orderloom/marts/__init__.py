"""Data marts built from the staging tables: fulfilment, freight, satisfaction, buyers and revenue."""
