"""DataFrame operators of the inventory, one module per stage."""
