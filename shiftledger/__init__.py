"""Consolidate factory production reports on Spark and analyse the resulting master table."""

from shiftledger.layouts import LAYOUT_A, LAYOUT_B, LAYOUT_C, LAYOUTS, Layout
from shiftledger.session import build_session

__all__ = ["LAYOUTS", "LAYOUT_A", "LAYOUT_B", "LAYOUT_C", "Layout", "build_session"]
