"""Tarnhouse: a Raw, Silver and Gold lakehouse for metric feeds, built from Spark jobs."""

from tarnhouse.lakehouse import Lakehouse
from tarnhouse.session import build_session

__all__ = ["Lakehouse", "build_session"]
