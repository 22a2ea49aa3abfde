"""DataFrame operators: routing, flattening, validation, watchlists, joins and ordered lookups."""
