"""Generic relational building blocks: top-k, shares, dictionaries, splits, joins."""
