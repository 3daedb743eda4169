"""Visit, customer, sales, advertising, product and traffic analytics over the raw tables."""
