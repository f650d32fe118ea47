"""DataFrame -> DataFrame transforms: band integrals, entry views, joins and requests."""
