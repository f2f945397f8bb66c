"""Spark reports, validated bulk writes, streaming jobs and models for a shop's orders and payments."""

from ordermill.calls import Refused, Till
from ordermill.session import build_session, configure
from ordermill.shop import Change, Shop
from ordermill.sources.store import Store
from ordermill.sources.tables import read_shop, read_table

__all__ = [
    "Change",
    "Refused",
    "Shop",
    "Store",
    "Till",
    "build_session",
    "configure",
    "read_shop",
    "read_table",
]
