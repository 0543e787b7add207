"""Reusable DataFrame transformations that tolerate heavy skew, such as one key holding a third of the rows."""
