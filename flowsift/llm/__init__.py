"""Operators for preparing text corpora: extraction, filters, de-duplication, packing, archives."""
