"""Reusable DataFrame transformations that are independent of the crime record schema."""
