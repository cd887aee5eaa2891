"""Output storage: the layered warehouse, an external SQL warehouse and scratch space."""
