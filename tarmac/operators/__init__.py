"""DataFrame operators: flight filters, aggregates, joins, orderings and estimates."""
