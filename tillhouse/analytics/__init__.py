"""Business reports over the whole sales history: orders, products, customers and baskets."""
