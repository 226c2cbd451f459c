"""Spark jobs for reporting, data repair and analytics on a learning platform."""

from rollbook.session import build_session
from rollbook.settings import Settings
from rollbook.workspace import Workspace

__all__ = ["Settings", "Workspace", "build_session"]
