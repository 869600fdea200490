"""DataFrame operators: projections and routing, joins, aggregates, windows, layout, iteration."""
