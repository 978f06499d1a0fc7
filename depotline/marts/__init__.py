"""Lazily evaluated, denormalised reporting views for sales, purchasing, production and stock."""
