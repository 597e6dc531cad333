"""DataFrame operators: filters, joins, aggregations, ordered and graph operators."""
