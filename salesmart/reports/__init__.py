"""Reports on sales, products, customers and shipping.

Order lines are always aggregated first, so window functions only run over months, days or distinct values.
"""
