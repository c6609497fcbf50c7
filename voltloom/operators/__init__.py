"""Storage-agnostic DataFrame transformations.

Unless documented otherwise, `readings`, `snapshots` and `events` are the silver fact tables, which
have non-null ids and event times but may contain duplicates. `locations` and `tariffs` are the
silver dimension tables. Names are matched exactly, and null names form their own group.
"""
